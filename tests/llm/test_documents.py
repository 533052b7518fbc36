"""Corpus operations against brute-force versions on small, invented documents."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ratingscope.llm import (
    archive_audit,
    components,
    decontaminate,
    language_model,
    mixing,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, score double"
LONG_LINE = " ".join(f"word{i}" for i in range(60))
ODD = [
    (None, None, None, None),
    (1, None, "a", 0.5),
    (2, "", "a", 0.5),
    (3, " \t\n ", None, None),
    (4, "one", "b", 0.5),
    (5, "one two three four", "b", 0.5),
    (5, "one two three four", "b", 0.5),
    (6, LONG_LINE + "\nown words of six", "a", None),
    (7, "own words of seven\n" + LONG_LINE.upper() + "!", "c", None),
    (8, "x" * 5000 + " " + "y " * 3000, "c", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def random_documents(n, seed=3):
    random = np.random.default_rng(seed)
    vocabulary = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "or", "is", "ul")]
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 90))) for _ in range(n)]
    for i in range(0, n - 1, 4):  # near copies with one word changed
        texts[i + 1] = texts[i] + " end" if i % 8 else texts[i]
    return [(i, t, f"s{i % 5}", None) for i, t in enumerate(texts)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd):
    rows = [*ODD, *[(100 + i, *rest) for i, *rest in random_documents(120)]]
    got = sorted(map(tuple, simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = [min((r[0] for r, g in zip(rows, group) if g == own and r[0] is not None), default=None) for own in group]
    assert got == sorted(((r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, least)), key=str)


def test_tree_search_finds_every_close_pair():
    random = np.random.default_rng(0)
    points = random.integers(0, 2**63, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in random.choice(64, 3, False)) for _ in points[:500]], np.uint64)
    points = np.unique(np.concatenate([points, points[:500] ^ flips]))
    together = set()
    for half in simhash.HALVES:
        tree = simhash.vantage_tree(points[::3], half, 1, 50)
        assert len(tree) > 10
        for _, found in simhash.route(points, tree, half, 1):
            a, b = np.nonzero(np.bitwise_count(found[:, None] ^ found[None]) <= 3)
            together |= {(int(x), int(y)) for x, y in zip(found[a], found[b])}
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 3)
    assert together == {(int(x), int(y)) for x, y in zip(points[a], points[b])}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}} | {k: v for k, v in found.items() if k == v}


def test_repeated_passages_keep_the_first_and_round_trip(odd):
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(odd).collect()}
    originals = {r[0]: r[1] for r in ODD}
    assert rows[6]["text"] == originals[6]
    assert rows[7]["text"] == "own words of seven\n"
    (span,) = rows[7]["removed"]
    assert originals[7][span["start"] : span["end"]] == LONG_LINE.upper() + "!" and span["first"] == 6
    assert all(rows[i]["text"] == originals[i] for i in (1, 2, 3, 4, 5, 8))


def greedy_cover(doc, item):
    """Words of the item that greedy tiling covers, straight from the definition."""
    free_doc, free_item, covered = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (4, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and free_doc[i + n] and free_item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < 5:
            return covered
        free_doc[i : i + n] = free_item[j : j + n] = [False] * n
        covered += n


def test_contamination_equals_greedy_tiling(spark, odd):
    item = [f"q{i}" for i in range(30)]
    docs = [
        (1, " ".join(["intro", *item[15:], "and", *item[:15], "outro"])),  # reordered
        (2, " ".join(item[:20])),
        (3, " ".join(item[::-1])),
        (4, " ".join(item).upper().replace(" ", ", ")),
        (5, None),
        (6, " ".join([*item[:26]] * 3)),
    ]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (10, "too short"), (None, None)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    expected = {i: greedy_cover(re.findall(r"\w+", (t or "").lower()), item) for i, t in docs}
    assert {r["doc_id"]: r["covered_words"] for r in found} == {i: n for i, n in expected.items() if n >= 24}
    assert {r["item_id"] for r in found} == {9}
    assert decontaminate.contaminated(odd, benchmark).count() == 0


def test_mix_meets_every_target(spark, odd, empty):
    docs = spark.createDataFrame([*[(100 + i, *rest) for i, *rest in random_documents(300)], *ODD], SCHEMA)
    plan = mixing.mix_plan(docs)
    rows = plan.collect()
    assert len(rows) == 310 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    by_source = plan.join(docs.select("doc_id", "source").distinct(), "doc_id").groupBy("source")
    for r in by_source.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).filter("source like 's%'").collect():
        assert abs(r["taken"] - r["target"]) <= 0.5
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_plan(docs.repartition(7)).collect()))
    words = mixing.take_mix(docs.filter("source like 's%'"), plan).agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == plan.join(docs.filter("source like 's%'").select("doc_id"), "doc_id").agg(F.sum("taken")).first()[0]
    assert mixing.mix_plan(empty).count() == 0


def test_targets_stop_at_the_ceiling(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), (None, 890, 1)], "source string, source_size long, docs long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 1000 words by weights 5, 2, 1: a stops at 30, then b at 300, and the rest gets 670.
    assert targets == {"a": pytest.approx(30), "b": pytest.approx(300), None: pytest.approx(670)}


def test_toxicity_finds_unseen_forms(spark, odd):
    # Invented insults; each labelled document has one among ordinary words.
    clean = [t for _, t, _, _ in random_documents(240, seed=5)]
    insults = ["grobnix", "schmolk", "grobnixer"]
    texts = [f"{t} {insults[i % 3]} bis" if i % 2 else t for i, t in enumerate(clean)]
    model = toxicity.fit([toxicity.tokens(t) for t in texts], np.arange(len(texts)) % 2 == 1)
    held_out = [("ben lor grobnixen", 1), ("ta g r o b n i x ul", 1), ("Schmolk!", 1), ("ben lor tis", 0), ("", 0), (None, 0)]
    docs = spark.createDataFrame(held_out, "text string, toxic int")
    for r in docs.select("text", "toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect():
        assert 0 <= r["score"] <= 1 and (r["score"] >= 0.3) == bool(r["toxic"]), r
    assert odd.select(toxicity.toxicity(F.col("text"), model)).count() == len(ODD)


def test_surrogates_are_consistent_and_distinct(spark, odd):
    # People, addresses and secrets are invented for this test.
    docs = [
        (1, "Mr. John Smith, +1 (606) 555-7814, jo@x.org and Mrs Anna Smith."),
        (2, "Mr Smith: 606-555-7814 or JO@X.org. Card 4539 1488 0343 6467, from 10.2.3.4."),
        (3, 'Plain words. Version 2.0, 12 of 30; token = "0641917ea4e9"'),
    ]
    new = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "k").collect()}
    for secret in ("John", "Anna", "Smith", "7814", "jo@x", "6467", "10.2.3.4", "0641917ea4e9"):
        assert not any(secret in text for text in new.values())
    family = re.search(r"Mr\. \w+ (\w+),", new[1])[1]
    assert f"Mrs {re.search(r'Mrs (\w+)', new[1])[1]} {family}." in new[1] and f"Mr {family}:" in new[2]
    assert re.search(r"\+1 \((\d+)\) ", new[1])[1] == re.search(r": (\d+)-", new[2])[1]
    assert re.search(r"\S+@\S+\.com", new[1])[0] == re.search(r"\S+@\S+\.com", new[2])[0]
    assert new[3].startswith("Plain words. Version 2.0, 12 of 30; token = ")
    same = personal_data.replace_personal_data(odd, "k")
    assert sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))
    many = spark.range(3000).select(F.lit("national id").alias("kind"), F.format_string("%03d-%02d", F.col("id") % 1000, (F.col("id") / 1000).cast("int")).alias("identity"))
    table = personal_data.surrogates(many, "k")
    assert table.select("surrogate").distinct().count() == 3000
    assert table.join(many.select(F.col("identity").alias("surrogate")), "surrogate").count() == 0


def test_secrets_are_found_in_any_letter_case(spark):
    # The secrets are invented for this test; the last two texts have no digit or at sign.
    secrets = ['TOKEN = "9233A8C4D1"', "API_KEY=abc123def", "Password: hunterhunter", "SECRET=correcthorse"]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(secrets)], "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(docs, "k").collect()}
    for i, secret in enumerate(secrets):
        name, value = re.match(r"(\w+\W+)(\w+)", secret).groups()
        assert new[i].startswith(f"see {name}") and new[i].endswith(" there") and value not in new[i]


def test_names_are_replaced_where_they_stand_alone(spark):
    # People are invented for this test.
    docs = [
        (None, "Mr John Smith called. Smith said: John's Smithy, 3 Smiths."),
        (1, "Smith is a trade."),
        (2, "Dr Smith and Prof. Robin Jones met Mrs Robin Hill; Jones left, Robin stayed."),
    ]
    new = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "k").collect()}
    given, family = re.match(r"Mr (\w+) (\w+) called", new[None]).groups()
    assert new[None] == f"Mr {given} {family} called. {family} said: {given}'s Smithy, 3 Smiths." and family != "Smith"
    assert new[1] == docs[1][1]
    jones = re.match(rf"Dr {family} and Prof\. \w+ (\w+) met", new[2])[1]
    assert f"; {jones} left, " in new[2] and not re.search("Smith|Robin H|Jones|Hill|Robin stayed", new[2])


def test_introduced_double_and_greek_names_and_bank_accounts(spark):
    # People and the account's owner are invented for this test; the number is a well-known example.
    docs = [
        (1, "Hello, my name is John Smith. Smith-run shops."),
        (2, "Mrs Ng-Lee came; Ng-Lee left - at once."),
        (3, "Dr Παπαδόπουλος"),
        (4, "Pay to DE89 3704 0044 0532 0130 00 or DE89370400440532013000."),
        (5, "My name is long. Signed by Everyone, WW12 THIS WILL stay."),
    ]
    new = {r["doc_id"]: r["text"] for r in personal_data.replace_personal_data(spark.createDataFrame(docs, "doc_id long, text string"), "k").collect()}
    given, family = re.match(r"Hello, my name is (\w+) (\w+)\.", new[1]).groups()
    assert new[1].endswith(f" {family}-run shops.") and given != "John" and family != "Smith"
    lee = re.match(r"Mrs (\w+) came; ", new[2])[1]
    assert new[2] == f"Mrs {lee} came; {lee} left - at once."
    assert re.fullmatch("Dr [\u0370-\u03ff]+", new[3]) and new[3] != docs[2][1]
    spaced, plain = re.fullmatch(r"Pay to (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d) or (DE\d{20})\.", new[4]).groups()
    assert spaced.replace(" ", "") == plain != "DE89370400440532013000"
    assert int(plain[4:] + "1314" + plain[2:4]) % 97 == 1
    assert new[5] == docs[4][1]


def test_section_tokens_add_up(spark, odd):
    docs = [(r[0], r[1]) for r in ODD] + [(20, "Äpfel und Öl\n\n\nfür 3 €.\n"), (21, "a\nb"), (22, "<|endoftext|>\n漢字")]
    got = token_counts.section_tokens(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding: tiktoken.Encoding = token_counts.encoder(file.read())[0]
    for doc, text in docs[4:]:
        rows = sorted((r for r in got if r["doc_id"] == doc), key=lambda r: r["section"])[: (text or "").count("\n") + 1]
        ids = encoding.encode_ordinary(text)
        assert sum(r["n_tokens"] for r in rows) == len(ids) == rows[0]["doc_tokens"]
        assert "".join(text[r["start"] : r["end"]] for r in rows) == text
        starts = encoding.decode_with_offsets(ids)[1]
        assert [r["n_tokens"] for r in rows] == [sum(r["start"] <= s < r["end"] for s in starts) for r in rows]
    assert {r["doc_tokens"] for r in got if r["doc_id"] in (1, 2)} == {0}


def test_quality_measures_equal_brute_force(spark, odd):
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [r[1] for r in ODD] + [f"{passage} x {passage}", "a b " * 30, "l\nl\n\nl \nm #$%", f"{passage} {passage} " + LONG_LINE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in quality_rules.quality_verdict(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeats) > 30 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_language_model_scores(spark, empty):
    rows = [*ODD, *[(100 + i, *rest) for i, *rest in random_documents(200)]]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = language_model.score_texts(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()), " "] for r in rows]
    count = Counter(t for found, h in zip(tokens, held) if not h for t in found)
    total, distinct = sum(count.values()), len(count)
    expected = [
        (r[0], len(t), sum(count[w] > 0 for w in t), round(sum(np.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 4))
        for r, t in zip(rows, tokens)
    ]
    assert sorted(((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got), key=str) == sorted(expected, key=str)
    assert {r["train_tokens"] for r in got} == {total}
    assert all(r["score"] < 0 for r in got)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_language_model_reads_texts_to_count_sample_and_train_only(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(f"d{i}", f"w{i % 7} w{i % 5} end") for i in range(50)], "doc_id string, text string")
    docs = docs.withColumn("text", F.udf(counted, "string")("text"))
    assert language_model.score_texts(docs, F.lit(False)).count() == 50
    assert 100 <= read.value <= 150


def test_words_of_one_class_are_told_apart(spark):
    # Two invented words with equal endings, so in one shared class, each after its own word.
    random = np.random.default_rng(1)
    common = [f"w{i}" for i in range(language_model.TOP_WORDS)]
    texts = [" ".join([*random.permutation(common)[:60], *(["w1 zagom"] if i % 2 else ["w2 zugom"])]) for i in range(400)]
    texts += [" ".join(common)] * 200
    trials = ["w1 zagom", "w1 zugom", "w2 zugom", "w2 zagom"]
    docs = spark.createDataFrame(list(enumerate(trials + texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 4).filter("doc_id < 4").collect()}
    assert got[0] > got[1] + 0.3 and got[2] > got[3] + 0.3


def test_word_shares_of_a_class_add_up_to_one(spark):
    random = np.random.default_rng(2)
    features = random.standard_normal((language_model.CLASSES + 1, language_model.DIMENSIONS)).astype(np.float32)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    often = np.full(len(features), 1 / len(features), np.float32)
    uses = np.array([1, 5, 200])
    vectors = language_model.fitted_vectors(uses[:, None] * features[:3], uses, features, often)
    after = np.exp(np.column_stack([features, np.ones(len(features))]) @ vectors.T)
    assert often @ after == pytest.approx(1, abs=1e-3) and (after[[0, 1, 2], [0, 1, 2]] > 1).all()
    rows = [(bytearray(f"{i}om", "ascii"), int(n), bytearray(v.tobytes())) for i, (n, v) in enumerate(zip(uses, vectors))]
    total = language_model.class_sums(spark.createDataFrame(rows, "word binary, learnt long, vector binary"), features, often)
    at = language_model.classes_of([b"0om"], {})[0] - language_model.TOP_WORDS
    assert total[at] == pytest.approx(0.5 + after @ (uses + 0.5), rel=1e-4)
    assert total[at - 1] == pytest.approx(0.5)


def test_network_learns_an_order_and_is_normalised():
    random = np.random.default_rng(0)
    words = np.concatenate([[language_model.START, *(np.arange(40) + random.integers(3)) % 3] for _ in range(300)])
    shares = np.full(language_model.CLASSES, 1e-6)
    shares[:3] = 1 / 3
    trainer = language_model.Trainer(language_model.Network.initial(shares), shares, 0.1, 0)
    for _ in range(6):
        trainer.learn(words)
    net = trainer.net
    score = net.vectors[0] @ net.before[0] + net.vectors[1] @ net.before[1]
    logit = net.outputs @ score + net.bias
    p = np.exp(logit - net.normalisers()[0, 1])
    assert p.sum() == pytest.approx(1, abs=1e-3) and p[2] > 0.9


def test_audit_names_exactly_the_damaged_records(spark):
    size = 40_000
    rows = [(f"a{i % 3}", (i // 3) * size, f"record {i} " + "x" * 50) for i in range(600)]
    copy = {r[:2]: r for r in rows}
    copy[rows[5][:2]] = (*rows[5][:2], "changed")
    del copy[rows[77][:2]]
    copy["new"] = ("a1", 10**9, "more")
    schema = "archive string, offset long, content string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(list(copy.values()), schema)
    found = {(r["archive"], r["offset"], r["finding"]) for r in archive_audit.damaged_records(first, second).collect()}
    assert found == {(*rows[5][:2], "altered"), (*rows[77][:2], "missing"), ("a1", 10**9, "added")}
    nulls = spark.createDataFrame([(None, None, None), (None, None, None), ("a", 0, None)], schema)
    assert archive_audit.damaged_records(nulls, nulls).count() == 0
    assert archive_audit.damaged_records(nulls, nulls.limit(0)).count() == 3
