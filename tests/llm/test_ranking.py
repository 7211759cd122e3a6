"""Ranked search against a plain scan of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plain_ranking(docs, items, k):
    texts = [(i, Counter(plain_terms(t))) for i, t in docs]
    texts = [(i, c) for i, c in texts if c]
    count, total = len(texts), sum(c.total() for _, c in texts)
    df = Counter(term for _, c in texts for term in c)
    out = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, counts in texts:
            m = 100 - 25 + (25 * counts.total() * count) // total
            score = 0
            for term in plain_terms(text):
                if tf := counts[term]:
                    w = math.floor(1000 * math.log((2 * count + 2) / (2 * df[term] + 1)))
                    score += w * ((1000000000 * tf) // (1000 * tf + 12 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def made():
    """Made-up texts: a few very frequent words, many rare ones, copies and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "日本", "x y", "A1"]

    def text(length):
        return " ".join(words[min(int(draw.expovariate(0.02)), len(words) - 1)] for _ in range(length))

    docs = [(i, text(draw.choice([1, 5, 30, 200]))) for i in range(1500)]
    docs += [(i, docs[7][1]) for i in range(1500, 1900)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, "w1 w2"), (3, "w5 w5")]
    docs.append((2003, "W1, w300 " * 200_000))
    items = [(i, text(20)) for i in range(12)] + [(20, None), (21, "..."), (22, "nowhere"), (23, "w1 w1 w1 w2-w3"), (1, "w9"), (0, text(3))]
    return docs, [*items, items[2]]


@pytest.mark.parametrize("characters", [ranking.BLOCK, 300])
def test_ranking_equals_a_plain_scan(spark, made, monkeypatch, characters):
    monkeypatch.setattr(ranking, "BLOCK", characters)
    docs, items = made
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    found = [tuple(r) for r in ranking.ranked(table, asked, 20).collect()]
    wanted = plain_ranking(docs, [i for i in items if i[1] is not None], 20)
    assert sorted(found) == sorted(wanted)


@pytest.mark.parametrize("short", [0.0, 0.05, 1.0])
def test_search_finds_the_best_scores(monkeypatch, short):
    monkeypatch.setattr(ranking, "SHORT", short)
    monkeypatch.setattr(ranking, "STRETCH", 64)
    draw = np.random.default_rng(2)
    held = draw.random((3000, 8)) < [0.9, 0.6, 0.3, 0.1, 0.04, 0.02, 0.01, 0.001]
    times = draw.integers(1, 9, held.shape) * held
    terms = pa.array([np.flatnonzero(row).tolist() for row in held], pa.list_(pa.int32()))
    counts = pa.array([row[row > 0].tolist() for row in times], pa.list_(pa.int64()))
    lengths, weights = np.full(3000, 20), np.array([1, 40, 90, 200, 0, 500, 900, 2000])
    index = ranking.Index(lengths, terms, counts, (3000, 60_000), 8)
    whole = ((1_000_000_000 * times) // (1000 * times + 12 * 100) * weights).sum(axis=1)
    docs, scores = ranking.search(index, np.arange(8), weights, 10, 1)
    assert sorted(scores)[-10:] == sorted(whole)[-10:] and (whole[docs] == scores).all()
    docs, scores = ranking.search(index, np.arange(8), weights, 10, int(np.sort(whole)[-4]))
    assert sorted(scores)[-4:] == sorted(whole)[-4:]


def test_long_lists_are_skipped():
    """Once the cutoff is high, documents that only hold frequent terms are not returned."""
    terms = pa.array([[0, 1] if i % 500 == 0 else [0] for i in range(5000)], pa.list_(pa.int32()))
    times = pa.array([[1] * len(t) for t in terms.to_pylist()], pa.list_(pa.int64()))
    index = ranking.Index(np.full(5000, 10), terms, times, (5000, 50_000), 2)
    docs, _ = ranking.search(index, np.array([0, 1]), np.array([1, 5000]), 3, 1)
    assert set(docs.tolist()) == {*range(0, 5000, 500)}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.ranked(docs.where("false"), asked, 5).count() == 0
    assert ranking.ranked(docs, asked.where("false"), 5).count() == 0
