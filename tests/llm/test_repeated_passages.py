"""Repeated passages against a search for shared word windows."""

import random
import re

import pytest

from ratingscope.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\W_]+")


def prose(rng, words):
    """Made-up sentences of 4 to 12 words, none of which repeats by chance."""
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(rng.randint(4, 12))]
        out += [*sentence[:-1], sentence[-1] + "."]
    return out[:words]


def in_shared_windows(texts, width):
    """For each text, the words in windows of ``width`` that an earlier text has."""
    seen, out = set(), []
    for text in texts:
        words = [w.lower() for w in WORD.findall(text)]
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        marked = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + width)}
        out.append([w for j, w in enumerate(words) if j in marked])
        seen.update(windows)
    return out


def test_passages_inside_sentences_are_found_whole(spark):
    rng = random.Random(4)
    passages = [prose(rng, n)[3:] for n in (63, 70, 90, 40)]  # each starts inside a sentence; the last is too short
    texts = [" ".join(prose(rng, 30) + p + prose(rng, 25)) for p in passages for _ in range(3)]
    rows = spark.createDataFrame([(f"d{i:02}", t, i) for i, t in enumerate(texts)], "doc_id string, text string, unit int").repartition(4)
    found = {r["doc_id"]: r for r in remove_repeated_passages(rows).collect()}
    for i, (text, shared) in enumerate(zip(texts, in_shared_windows(texts, 50))):
        row = found[f"d{i:02}"]
        gone = " ".join(text[s["start"] : s["end"]] for s in row["removed"])
        assert [w.lower() for w in WORD.findall(gone)] == shared
        assert WORD.findall(row["text"]) == [w for w in WORD.findall(text) if w.lower() not in shared]
        assert row["unit"] == i and bool(shared) == (i % 3 > 0 and i < 9)
        assert {s["first"] for s in row["removed"]} <= {f"d{n:02}" for n in range(i - i % 3, i)}


def test_common_sentences_and_clashing_columns(spark):
    """A third of all made-up documents share one line; it is short and stays."""
    rng = random.Random(1)
    line = "Call us now for more about this offer."
    rows = [(i, " ".join(prose(rng, 20)) + ("\n" + line if i % 3 == 0 else ""), "k", -1) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, id int")
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "key", "id", "removed"]
    assert sorted((r["doc_id"], r["text"], r["key"], r["id"]) for r in found.collect()) == rows
    assert found.filter("size(removed) > 0").count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_no_documents(spark, kind):
    assert remove_repeated_passages(spark.createDataFrame([], f"doc_id {kind}, text string")).collect() == []
