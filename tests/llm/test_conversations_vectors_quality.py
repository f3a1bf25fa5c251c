"""Conversation repair, hard negatives and the text quality classifier; all rows here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelkit.llm.conversation_repair import FOLLOWS, cheapest_edits, repair_conversations
from funnelkit.llm.hard_negatives import choose_primes, exact_scores, hard_negatives, whole_numbers, _centred
from funnelkit.llm.text_quality import fit_classifier, ngrams, with_score
from funnelkit.llm.words import chunks


def all_repairs(rows, last="", at=0, cost=0, audit=""):
    """Every sequence of edits that costs no more than deleting all rows."""
    if cost > 4 * len(rows):
        return
    if at == len(rows) and last in ("", "a"):
        yield cost, audit
    yield from all_repairs(rows, FOLLOWS[last], at, cost + 3, audit + "I")
    if at < len(rows):
        initial, fault = rows[at]
        yield from all_repairs(rows, last, at + 1, cost + 4, audit + "D")
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            yield from all_repairs(rows, FOLLOWS[last], at + 1, cost + 3 + extra, audit + "R")
            if initial == FOLLOWS[last] or (initial == "s" and not last):
                yield from all_repairs(rows, initial, at + 1, cost + extra, audit + "K")


def test_repairs_are_the_cheapest_and_ascii_least():
    draw = random.Random(3)
    for _ in range(300):
        rows = [(draw.choice(["s", "u", "a", "x", ""]), draw.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(draw.randrange(6))]
        assert cheapest_edits(rows) == min(all_repairs(rows)), rows


def test_a_very_long_conversation_is_repaired():
    cost, audit = cheapest_edits([("u", ""), ("u", "")] * 20_000)
    assert (cost, len(audit)) == (60_000, 40_000)


def test_conversation_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
        (2, None, None, None), (2, 5, "assistant", " \t"),
        (None, 3, "user", "Why?"), (None, 4, "assistant", "So."),
    ]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report = {r.conv_id: r for r in found.collect()}
    assert len(report) == 3
    first = report[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 1)
    assert (first.cost, first.audit) == (7, "KKDK")
    assert [(t.role, t.text) for t in first.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert (report[2].blank, report[2].cost, report[2].audit, report[2].repaired) == (2, 8, "DD", [])
    assert (report[None].cost, report[None].audit) == (0, "KK")
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_scores_are_exact():
    draw = np.random.Generator(np.random.PCG64(1))
    left, right = (draw.integers(-60_000, 60_000, (n, 70)) for n in (30, 50))
    primes = choose_primes(70, 60_000)
    parts = [[_centred(m.astype(float), p).astype(np.float32) for p in primes] for m in (left, right)]
    assert (exact_scores(*parts, primes).astype(np.int64) == left @ right.T).all()
    with pytest.raises(ValueError):
        choose_primes(64, 1 << 30)


def brute_negatives(rows):
    rows = [r for r in rows if None not in r and None not in r[2]]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    for anchor in (r for r in rows if r[0] % 10 == 0):
        order = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for positive in [r for r in order if r[1] == anchor[1]][:5]:
            top = score(anchor, positive)
            near = [r for r in order if r[1] != anchor[1] and 30 * top <= 100 * score(anchor, r) <= 90 * top][:10]
            yield from ((anchor[0], positive[0], i + 1, r[0], top, score(anchor, r)) for i, r in enumerate(near))


def test_hard_negatives_equal_brute_force(spark):
    draw = random.Random(9)
    rows = [(i, draw.randrange(3), [draw.randrange(-3, 9) for _ in range(5)]) for i in range(300)]
    rows += [(300, None, [1] * 5), (310, 1, None), (320, 1, [1, None, 1, 1, 1]), (None, 1, [1] * 5), (330, 7, [9] * 5)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>").withColumn("score", F.lit("clash")).repartition(7)
    found = hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_negatives(rows))
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([1.0, None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_numbers("v", 256).alias("v")).collect()
    assert [r.v for r in found] == [[128, -1], None, None, None, None, []]


def test_ngrams_do_not_cross_texts():
    column = pa.array(["ab cd", None, "", "ab cd", "x"])
    text, bucket = ngrams(next(chunks(column)))
    own = [sorted(bucket[text == i]) for i in range(5)]
    assert own[0] == own[3] and own[1] == own[2] == [] and len(own[4]) == 1
    assert len(own[0]) == 2 + 3


def test_classifier_tells_held_out_texts_apart(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices(["ta", "ri", "mo", "ne", "lu"], k=draw.randrange(1, 4)))
    good = lambda: " ".join(word() for _ in range(draw.randrange(5, 60))) + "."
    bad = lambda: draw.choice([" ".join(word() + "%%%" for _ in range(30)), " ".join([word()] * 40), good().upper()])
    rows = [(i, (good, bad)[i % 3 == 0](), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(-1, None, ""), (-2, "", "")], "doc_id long, text string, score_ string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(5, None), (None, 1)], "doc_id long, quality int")
    classifier = fit_classifier(docs, labels)
    scores = {r.doc_id: r.score for r in with_score(docs, "score", classifier).collect()}
    right = [(scores[i] >= 0.5) == q for i, _, q in rows if i >= 600]
    assert sum(right) / len(right) > 0.95
    assert scores[-1] == scores[-2] and all(0 <= s <= 1 for s in scores.values())
    unlabelled = fit_classifier(docs, labels.limit(0))
    assert {r.score for r in with_score(docs, "score", unlabelled).collect()} == {0.5}
    assert with_score(docs.limit(0), "score", classifier).count() == 0
