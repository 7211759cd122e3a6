"""Shards, mixes, near duplicates, top-k search and URL filters against plain versions."""

import datetime
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptide.llm import jaccard, mixing, sharding, topk, urls, vectors
from shoptide.llm.components import connected_components


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = [(i, i % 7) for i in range(500)] + [(None, 1)] * 300 + [(3, 3)] * 40
    df = spark.createDataFrame(rows, "doc_id long, size int")
    found = sharding.assign_shards(df, "doc_id", 16).collect()
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(a), b) for a, b in rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 16 and {len(s) for s in slots.values()} <= {52, 53}
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert sharding.assign_shards(df.where("false"), "doc_id", 16).count() == 0


def test_one_more_shard_takes_cells_only_into_itself():
    before, after = sharding.ring_owners(16), sharding.ring_owners(17)
    assert set(after[before != after]) == {16}


def test_most_rows_stay_when_loads_are_bounded():
    counts = np.random.default_rng(1).integers(0, 5, sharding.CELLS)
    owners = sharding.ring_owners(16)
    home = sum(end - first for cell, first, end, shard, _ in sharding.place_cells(counts, 16, owners) if owners[cell] == shard)
    assert home > 0.85 * counts.sum()


def test_targets_are_shared_by_weight_up_to_their_caps():
    assert mixing.source_targets([10, 10, 10], (5, 2, 1), 45, 2) == [20, 50 / 3, 25 / 3]
    assert mixing.source_targets([], (1,), 0, 2) == []
    assert mixing.source_targets([0, 4], (5, 2), 6, 2) == [0, 6]


def test_lengths_fit_the_budget_exactly_where_they_can():
    rng = random.Random(5)
    for _ in range(50):
        lengths = np.array(rng.sample(range(1, 60), 8))
        counts = np.array([rng.randint(1, 6) for _ in lengths])
        budget = rng.randint(0, int(lengths @ counts))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + n * length for s in sums for n in range(count + 1)}
        take = mixing._knapsack(lengths, counts, budget)
        assert (take <= counts).all() and lengths @ take == max(s for s in sums if s <= budget)
        assert lengths @ mixing.fit_lengths(lengths, counts, budget, knapsack=64) <= budget


def test_a_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["b", "a", None, "a"]), "w " * rng.randint(0, 30), 1) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    first, again = (sorted(mixing.mix_copies(sized).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target = {}, {}
    for r in first:
        assert 0 <= r["copies"] <= 2
        taken[r.source] = taken.get(r.source, 0) + r["copies"] * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in first)
    assert mixing.mix_copies(sized.where("false")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (9, 8)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {**dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(20, 60), 7), 9: 8}
    assert dict(found) == expected


def test_near_duplicate_texts_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        for changes in (0, 0, 1, 1, 2, 9):
            copy = [*base]
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "new"
            texts.append(" ".join(copy))
    texts += [None, None, "", " ", "two words", "Two  words", "other words"]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = [[i != j and a and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("node", F.lit("x"))
    found = {r.doc_id: r for r in jaccard.near_duplicates(docs).collect()}
    assert [found[i].n_links for i in range(len(texts))] == [sum(map(bool, row)) for row in near]
    classes = [*range(len(texts))]
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j, n in enumerate(row) if n)]) for i, row in enumerate(near)]
    assert [found[i].class_id for i in range(len(texts))] == classes
    kept = jaccard.without_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(classes))


def test_prefixes_shorten_until_they_find_the_wanted_share():
    assert jaccard.fitting_prefix({8: 1999, 7: 1}, 4) == 8
    assert jaccard.fitting_prefix({8: 1500, 7: 400, 5: 100}, 4) == 5
    assert jaccard.fitting_prefix({8: 1500, 2: 500}, 4) == 4
    assert jaccard.fitting_prefix({8: 10}, 4) == jaccard.fitting_prefix({}, 4) == 4


def test_the_prefix_follows_how_alike_texts_are(spark):
    rng = random.Random(5)

    def prefix(changes):
        texts = []
        for _ in range(150):
            words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
            texts.append(" ".join(words))
            for at in range(changes):
                words[10 + 20 * at] = "new"
            texts.append(" ".join(words))
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        rows = jaccard.weighted_texts(jaccard.written(jaccard.features(docs), "signatures"))
        return jaccard.measured_prefix(docs, rows, jaccard.forest(rows), 0.8, 0.98)

    assert prefix(1) == 8 > prefix(2)


def test_a_pair_with_a_short_prefix_is_found_among_many_close_pairs(spark):
    rng = random.Random(6)

    def pair(changes):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        changed = [*words]
        for at in range(changes):
            changed[10 + 20 * at] = "new"
        return " ".join(words), " ".join(changed)

    def prefix(texts):
        one, two = (jaccard.signature(jaccard.Shingles()(text)).reshape(jaccard.TRIES, jaccard.DEPTH) for text in texts)
        return np.cumprod(one == two, axis=1).sum(axis=1).max()

    close = [text for _ in range(150) for text in pair(1)]
    far = next(p for p in iter(lambda: pair(2), None) if jaccard.shortest_prefix(recall=0.98) <= prefix(p) < jaccard.DEPTH)
    docs = spark.createDataFrame([*enumerate([*close, *far])], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in jaccard.near_duplicates(docs, recall=0.98).collect()} == {(i, 1) for i in range(0, 302, 2)}


def test_neighbours_in_different_batches_are_pairs_too():
    label = np.arange(jaccard.DEPTH, dtype=np.uint32).tobytes()
    batches = [pa.record_batch({"trie": [0] * len(nodes), "label": [label] * len(nodes), "node": nodes}) for nodes in ([1, 2], [3], [5, 4])]
    found = [pair for batch in jaccard._neighbours(4)(iter(batches)) for pair in zip(*batch.to_pydict().values())]
    assert found == [(1, 2), (2, 3), (3, 5), (4, 5)]


def test_rows_keep_columns_of_any_name(spark):
    columns = "doc_id long, text string, source string, _copies int, copies int, row int, size int, count int, p int, d int"
    docs = spark.createDataFrame([(i, f"a b {i // 2}", "s", 1, 2, 3, 4, 5, 6, 7) for i in range(8)], columns)
    kept = jaccard.without_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect())) == [tuple(r) for r in docs.collect()[::2]]
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and set(taken.collect()) == set(docs.collect())


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = np.repeat(rng.normal(size=(40, 16)), 6, axis=0)
    data = base + rng.normal(size=base.shape) * rng.choice([0, 0.05, 0.1], (len(base), 1))
    label = rng.integers(0, 2, len(base))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(data, label, strict=True))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(data), dtype=bool)
    links = np.array([found[i].n_links for i in range(len(data))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)
    assert all(found[i].component_id <= i for i in found)


def test_top_k_equals_a_full_sort(spark):
    rng = np.random.default_rng(6)
    data = rng.integers(-3, 4, (300, 10)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, v array<double>")
    df = df.union(df.where("vec_id = 7")).union(spark.createDataFrame([(900, [1.0])], df.schema))
    found = topk.top_k(df, df.where("vec_id % 50 = 0"), 4).collect()
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(data[q] @ v), i) for i, v in enumerate(data) if i != q)[:4]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert topk.top_k(df, df.where("false"), 4).count() == 0


def test_few_pairs_are_scored_whole():
    rng = np.random.default_rng(8)
    data = rng.normal(size=(4000, 64))
    data = np.floor(256 * data / np.linalg.norm(data, axis=1, keepdims=True))
    data[:200] = np.repeat(data[:20], 10, axis=0) + rng.integers(-9, 9, (200, 64))
    parts = np.stack([data[:200:10, a : a + 16] @ data[:, a : a + 16].T for a in range(0, 64, 16)])
    own = np.arange(0, 200, 10)[:, None] == np.arange(4000)
    row, at = topk.list_leaders(parts, own, 5)
    assert len(row) <= 20 * 4 * 5 and not own[row, at].any()
    leaders = topk.whole_scores(parts, row, at)
    cutoff = np.array([np.sort(leaders[row == q])[-5] for q in range(20)])
    row, at = topk.sufficient(parts, own, cutoff)
    assert len(row) < 0.05 * own.size
    for q in range(20):
        best = np.argsort(-np.where(own[q], -np.inf, parts[:, q].sum(axis=0)), kind="stable")[:5]
        assert set(best) <= set(at[row == q])


def test_numbers_that_are_none_leave_a_vector_out(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([None],), ([float("inf")],), (None,)], "embedding array<float>")
    assert [r[0] for r in df.select(topk.quantized()).collect()] == [[128.0, -1.0], None, None, None]


def day(n):
    return datetime.datetime(2026, 1, n)


@pytest.fixture
def entries(spark):
    rows = [
        ("Bad.example.com", day(5), True),
        ("bad.example.com", day(5), True),
        ("bad.example.com", day(9), False),
        ("example.org/a/b", day(1), True),
        (None, day(1), True),
        ("ok.example.net", None, True),
    ]
    return spark.createDataFrame(rows, "entry string, dated timestamp, listed boolean")


def test_captures_meet_the_lists_of_their_day(spark, entries):
    rows = [
        (1, "https://www.BAD.example.com:8080/x?q=1", day(4), []),
        (2, "https://www.BAD.example.com:8080/x?q=1", day(5), ["bad.example.com"]),
        (2, "https://www.BAD.example.com:8080/x?q=1", day(5), ["bad.example.com"]),
        (3, "http://bad.example.com", day(9), []),
        (4, "http://user@example.org/a/b/#top", day(2), ["example.org/a/b"]),
        (5, "http://example.org/a", day(2), []),
        (6, None, day(6), []),
        (7, "no address", day(6), []),
        (8, "http://bad.example.com/", None, []),
    ]
    captures = spark.createDataFrame([(i, u, t, "x") for i, u, t, _ in rows], "id int, url string, fetched_at timestamp, entry string")
    found = urls.filter_captures(captures, entries).orderBy("id").collect()
    assert [(r.id, r.blocked_by) for r in found] == [(i, b) for i, _, _, b in rows]
    assert urls.filter_captures(captures, entries.where("false")).where("size(blocked_by) > 0").count() == 0
