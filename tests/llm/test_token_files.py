"""Token files: exact round trips, and the same ids as an encoding of whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingscope.llm import token_files as tf

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def there_and_back(docs):
    sizes = np.array([len(d) for d in docs], np.int64)
    ids = np.array([i for d in docs for i in d], np.uint64)
    words, first, escapes = tf.pack(ids, sizes)
    assert (tf.unpack(words, first, sizes, escapes) == ids).all()
    return words, first, escapes


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=90), min_size=1, max_size=6))
def test_every_id_comes_back(docs):
    there_and_back(docs)


def test_words_hold_as_many_ids_as_fit():
    words, first, escapes = there_and_back([[1] * 60, [7] * 20, [2**60], [40_000] * 3])
    assert (words >> np.uint64(60)).tolist() == [1, 3, 0, 12]
    assert first.tolist() == [0, 1, 2, 3] and escapes.tolist() == [2**60]


def test_pieces_have_the_ids_of_the_whole_text():
    texts = [
        "  a  b\n c\n\n  d'll 's\t x\x1c y  z  ", "", " ", "don't  stop 'tis _a  _b", "12 3a　b  c \x85d", "a<|endoftext|> b <|endoftext|>c",
        "été हिन्दी 中文 \U0001f600 x",
    ]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = tf.Encoder(file.read())
    assert encoder.cuts
    whole = Tokenizer.from_file(TOKENIZER)
    for _ in range(2):  # from the tokenizer, then remembered
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [
            whole.encode(t, add_special_tokens=False).ids for t in texts
        ]


@pytest.fixture(scope="module")
def encoders():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    return tf.Encoder(definition), Tokenizer.from_str(definition)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("ab Té中\n\n\t .,'’s1_-\u0301\u00a0", max_size=40), max_size=4))
def test_no_cut_changes_an_id(encoders, texts):
    cut, whole = encoders
    assert [np.frombuffer(i, "<u4").tolist() for i in cut.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("aB é×हि中😀\n\r\x1c\x85\u00a0\u1680\u2003\u3000.'1", max_size=20), max_size=4))
def test_no_cut_splits_white_space(encoders, texts):
    cut, whole = encoders
    assert [np.frombuffer(i, "<u4").tolist() for i in cut.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_equal_pieces_are_looked_up_once(encoders, monkeypatch):
    cut, _ = encoders
    look_up, asked = cut._remembered, []
    monkeypatch.setattr(cut, "_remembered", lambda pieces: asked.extend(pieces) or look_up(pieces))
    cut.encode(["one two. one two", "one two"])
    assert sorted(asked) == [" one", " two", ".", "one"]


def test_forgotten_pieces_are_learnt_again(encoders, monkeypatch):
    monkeypatch.setattr(tf, "REMEMBERED", 4)
    cut, whole = encoders
    for text in ("one two three", "two four", "one five six seven", "two one"):
        assert np.frombuffer(cut.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block", [tf.BLOCK_IDS, 10])
def test_documents_come_back_in_order_of_their_ids(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(tf, "BLOCK_IDS", block)
    texts = {2**60 + 1: "one two", None: "no id", 5: None, 3: "", 9: "word " * 30_000}
    rows = [(i, t, 1) for i, t in texts.items()] + [(3, "", 1), (4, "again", 1), (4, "again", 1)]
    path = os.path.join(scratch, "ids")
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3), path, TOKENIZER, end_id=2)
    found = tf.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, 3, 3, 4, 4, 5, 9, 2**60 + 1]
    whole, start = Tokenizer.from_file(TOKENIZER), 0
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == [*whole.encode(texts.get(r["doc_id"], "again") or "", add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_no_documents(spark, scratch):
    path = os.path.join(scratch, "ids")
    tf.write_token_files(spark.createDataFrame([], "doc_id string, text string"), path, TOKENIZER)
    assert tf.read_token_files(spark, path).collect() == []
