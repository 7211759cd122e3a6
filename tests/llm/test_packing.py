"""Packing against the tokenizer's own ids and against what no packing can beat."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptide.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
TEXTS = [None, "", "It's <|endoftext|> ÀÉ é 日本\x1c語 1234", "word " * 30, "word " * 30, "long text, cut. " * 400, " \n "]


def whole(text):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    with open(PATH, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    placed = packing.packed(packing.token_pieces(docs, definition, 64), 64).persist()
    rows = placed.orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        pieces = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == whole(text)
        assert [(r.piece, r.start) for r in pieces] == [(n, 64 * n) for n in range(math.ceil(len(ids) / 64))]
        assert all(r.length == 64 for r in pieces[:-1])
    sequences = {r.sequence_id: np.frombuffer(r.ids, dtype="<u4") for r in packing.sequences(placed).collect()}
    assert max(map(len, sequences.values())) <= 64
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length].tobytes() == r.ids
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / 64)


def test_groups_hand_on_what_they_leave_open(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 200)
    rows = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).cast("int").alias("length"), F.lit("x").alias("offset"))
    found = packing.packed(rows.union(rows.limit(1)), 1000).toPandas()
    assert len(found) == 5001 and found.offset.min() == 0
    fills = found.groupby("sequence_id").length.sum()
    assert fills.max() <= 1000 and len(fills) <= 1.01 * math.ceil(found.length.sum() / 1000)
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    assert packing.packed(rows.where("false"), 1000).count() == 0


@pytest.mark.parametrize("lengths", [[60, 50, 40, 30, 20], [51] * 9, [100] * 3, [7, 5, 5, 5, 4, 4] * 20])
def test_search_only_ever_needs_fewer_sequences(lengths):
    lengths = np.array(lengths)
    one_each = np.arange(len(lengths))
    home = packing.improved(lengths, one_each, 100)
    fills = np.bincount(home, weights=lengths)
    assert fills.max() <= 100 and fills.sum() == lengths.sum()
    best = np.bincount(packing.improved(lengths, packing.best_fit(lengths, 100), 100), weights=lengths)
    assert (best > 0).sum() <= len(set(packing.best_fit(lengths, 100)))


def test_an_exchange_empties_what_best_fit_left_open():
    # Best fit in this order opens three sequences; 6+4 and 5+3+2 fill two.
    lengths = np.array([5, 4, 3, 6, 2])
    start = packing.best_fit(lengths, 10)
    assert len(set(start)) == 3 and len(set(packing.improved(lengths, start, 10))) == 2
