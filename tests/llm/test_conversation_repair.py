"""The cheapest repair against all repairs of small conversations."""

import random
import re
from hashlib import sha256

import pytest

from ratingscope.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, blank string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        spoken = text.strip(" \t\n\x0b\x0c\r")
        if not spoken:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if spoken[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and repaired turns, by trying every repair with up to two inserts."""
    kinds, best = faults(turns), []

    def go(at, cost, audit, out, inserts):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            best.append((cost, audit, out))
        if inserts:
            for role in ("user", "assistant"):
                go(at, cost + 5, audit + "I", [*out, (role, "")], inserts - 1)
        if at < len(turns):
            role, text = turns[at]
            go(at + 1, cost + 2, audit + "D", out, inserts)
            if kinds[at] not in ("blank", "duplicate"):
                more = 5 if kinds[at] == "truncated" else 0
                go(at + 1, cost + more, audit + "K", [*out, (role, text)], inserts)
                for given in ("user", "assistant"):
                    go(at + 1, cost + more + 1, audit + "R", [*out, (given, text)], inserts)

    go(0, 0, "", [], 2)
    return min(best)


def random_turns(seed):
    """Made-up conversations with every fault."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", " "], ["Yes.", "No!", "Why", "", " \t", "Well?", "So. "]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]


@pytest.fixture(scope="module", params=[cr.SEGMENT, 2])
def repaired(request, spark):
    """Repairs with conversations in one segment, and cut after every other turn."""
    given = {seed: random_turns(seed) for seed in range(60)}
    rows = [(c, t, *turn, "other") for c, turns in given.items() for t, turn in enumerate(turns)]
    before, cr.SEGMENT = cr.SEGMENT, request.param
    try:
        repairs = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        reports = {r["conv_id"]: r for r in repairs.reports.collect()}
        turns = {}
        for r in repairs.turns.orderBy("conv_id", "position").collect():
            turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
        digests = {r["conv_id"]: r["sha256"] for r in cr.conversation_digests(repairs.turns).collect()}
    finally:
        cr.SEGMENT = before
    return given, reports, turns, digests


def test_repairs_are_the_cheapest_and_first_by_audit(repaired):
    given, reports, turns, digests = repaired
    for conv, said in given.items():
        cost, audit, left = cheapest(said)
        assert (reports[conv]["cost"], reports[conv]["audit"]) == (cost, audit)
        assert turns.get(conv, []) == left
        if left:
            assert digests[conv] == sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_faults_are_counted_by_the_first_one_of_a_turn(repaired):
    given, reports, _, _ = repaired
    for conv, said in given.items():
        kinds = faults(said)
        assert [reports[conv][k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        assert reports[conv]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_missing_values_and_gaps(spark):
    rows = [
        (None, None, None, None, ""), (None, 4, "user", "Yes.", ""), (None, 4, "user", "Yes.", ""), (None, 9, "assistant", "x" * 100_000 + ".", ""),
        (1, None, "user", "Alone.", ""),
    ]
    found = {r["conv_id"]: r for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).reports.collect()}
    assert found[None].asDict() == {
        "conv_id": None, "gaps": 4, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 4, "audit": "DKDK",
    }
    assert (found[1]["gaps"], found[1]["cost"], found[1]["audit"]) == (0, 2, "D")


def test_no_conversations(spark):
    repairs = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.reports.count() == repairs.turns.count() == cr.conversation_digests(repairs.turns).count() == 0


def test_long_conversation_over_several_tasks(spark):
    """A made-up conversation of 5,000 turns, each tenth of which is blank."""
    said = spark.range(5000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 10 = 3, '', concat('Turn ', id, '.')) as text"
    )
    repairs = cr.repair_conversations(said)
    report = repairs.reports.first()
    assert report["blank"] == 500 and len(report["audit"].replace("I", "")) == 5000
    roles = "".join(r["role"][0] for r in repairs.turns.orderBy("position").collect())
    assert re.fullmatch("(ua)+", roles)
    # One of the two turns left alone by each blank turn goes too.
    assert report["cost"] == 2000
