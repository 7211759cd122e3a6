"""Approximate reports stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shoptide.plans import inputs, orders


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_buyers_per_product(spark, base):
    exact = {
        r.product_id: r.n
        for r in inputs.decoded(spark, base).groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    approx = {r.product_id: r.buyers for r in orders.approx_buyers_per_product(spark, base).collect()}
    assert set(approx) == set(exact)
    for pid, n in exact.items():
        if n <= 100:
            assert approx[pid] == n
        else:
            assert abs(approx[pid] - n) <= 0.05 * n


def test_amount_quantiles_by_rank(spark, base):
    amounts = sorted(r.total_amount for r in inputs.decoded(spark, base).select("total_amount").collect())
    n = len(amounts)
    got = {r.q: r.amount for r in orders.order_amount_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, base):
    decoded = inputs.decoded(spark, base)
    n = decoded.count()
    counts = {r.customer_id: r["count"] for r in decoded.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.share for r in orders.heavy_hitter_customers(spark, base).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, share in got.items():
        assert abs(share - counts[cid] / n) <= 0.001
