"""The range-split running aggregate equals a brute-force running aggregate, with one key
holding a third of the rows."""

import random

import pandas as pd
import pytest


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 60)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        out.append((key, rnd.randint(0, 500), i, value))
    return out


def brute(rows, inclusive, descending):
    df = pd.DataFrame(rows, columns=["k", "t", "i", "v"])
    out = {}
    for key, g in df.groupby("k"):
        g = g.sort_values(["t", "i"], ascending=not descending)
        seen = []
        for r in g.itertuples():
            if inclusive:
                seen.append(r.v)
            vals = [v for v in seen if v is not None and not pd.isna(v)]
            out[r.i] = (
                len(vals),
                sum(vals) if vals else None,
                max(vals) if vals else None,
                vals[-1] if vals else None,
            )
            if not inclusive:
                seen.append(r.v)
    return out


@pytest.mark.parametrize("most", [50_000, 7])
def test_as_of_lookup_matches_brute_force(spark, most):
    import datetime as dt

    from shoptide.operators.enrich import as_of_lookup

    rnd = random.Random(11)
    start = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    keys = ["hot"] * 6 + ["a", "b", "c"]
    versions = [(k, None, 0, 0, False, f"{k}-snap") for k in ("hot", "a")]
    seqs = rnd.sample(range(1, 10_000), 60)
    for seq in seqs:
        k = rnd.choice(keys)
        versions.append((k, rnd.randint(0, 300), 1, seq, rnd.random() < 0.2, f"{k}-{seq}"))
    facts = [(i, rnd.choice(keys), rnd.choice([rnd.randint(0, 300), rnd.choice([v[1] for v in versions if v[1]])]))
             for i in range(400)]

    def expected(key, minute):
        seen = [v for v in versions if v[0] == key and (v[1] is None or v[1] <= minute)]
        if not seen:
            return None
        best = max(seen, key=lambda v: (v[2], v[3]))
        return None if best[4] else best[5]

    fact_df = spark.createDataFrame(
        [(i, k, start + dt.timedelta(minutes=m)) for i, k, m in facts], "fid long, key string, ts timestamp"
    )
    version_df = spark.createDataFrame(
        [(k, None if t is None else int((start + dt.timedelta(minutes=t)).timestamp() * 1_000_000), r, s, d, (k, v))
         for k, t, r, s, d, v in versions],
        "id string, time_us long, _rank int, seq long, deleted boolean, row struct<id:string,value:string>",
    )
    got = {r.fid: r.value for r in as_of_lookup(fact_df, "key", "ts", version_df, ["id", "value"], most).collect()}
    want = {i: expected(k, m) for i, k, m in facts}
    assert got == {i: v for i, v in want.items() if v is not None}
