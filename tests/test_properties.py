"""Properties: pricing matches a decimal model, masking is idempotent, and routing,
upserts and totals obey their laws on generated input, odd rows included."""

from decimal import ROUND_FLOOR, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptide.functions.money import floor_to_cents
from shoptide.functions.records import CARD_MASK, mask_field
from shoptide.operators import intake, sink

costs = st.integers(min_value=0, max_value=500_000).map(lambda c: c / 100)
quantities = st.integers(min_value=-1, max_value=50)


def floor_model(qty: int, cost: float) -> float:
    """Multiply as doubles, then floor the double's shortest decimal text to cents."""
    return float(Decimal(repr(qty * cost)).quantize(Decimal("0.01"), rounding=ROUND_FLOOR))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(quantities, costs), min_size=1, max_size=300))
def test_floor_to_cents_matches_decimal_model(spark, pairs):
    df = spark.createDataFrame(pairs, "q int, c double")
    got = [r.a for r in df.select(floor_to_cents(F.col("q"), F.col("c")).alias("a")).collect()]
    assert got == [floor_model(q, c) for q, c in pairs]


def test_known_amounts(spark):
    df = spark.createDataFrame([(5, 19.99), (3, 0.70), (-1, 19.99), (1, 19.99)], "q int, c double")
    got = [r.a for r in df.select(floor_to_cents(F.col("q"), F.col("c")).alias("a")).collect()]
    assert got == [99.94, 2.09, -19.99, 19.99]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=25)), min_size=1, max_size=50))
def test_masking_is_idempotent(spark, cards):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(cards)], "id string, card_number string")
    once = mask_field(df)
    twice = mask_field(once)
    assert once.collect() == twice.collect()
    assert all((r.card_number is None) == (c is None) for r, c in zip(once.orderBy(F.col("id").cast("int")).collect(), cards))
    assert {r.card_number for r in once.collect()} <= {None, CARD_MASK}


requests = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "c", "a"])),
        st.one_of(st.none(), st.sampled_from(["u1", "u2", " u1"])),
        st.one_of(st.none(), st.sampled_from(["p1", "p2", "P1", "nope"])),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=9)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(requests)
def test_every_request_is_an_order_or_one_dead_letter(spark, rows):
    reqs = spark.createDataFrame(rows, "id string, customer_id string, product_id string, product_quantity int")
    products = spark.createDataFrame([("p1", "Lamp", 19.99), ("p2", "Gift", 0.0)], "id string, product_name string, product_cost double")
    classified = intake.with_outcome(intake.priced_requests(reqs, products))
    n_orders = intake.orders_of(classified).count()
    n_dead = intake.dead_letters_of(classified).count()
    assert n_orders + n_dead == len(rows)


updates = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(updates)
def test_upsert_last_update_wins_and_is_idempotent(spark, ups):
    target = spark.createDataFrame([("k1", 100), ("k9", 900)], "_id string, v int")
    rows = [(k, v, i) for i, (k, v) in enumerate(ups)]
    batch = spark.createDataFrame(rows, "k string, v int, pos int")
    keyed = batch.select(
        F.col("k").alias("_id"), F.when(F.col("v").isNotNull(), F.struct("v")).alias("value"), F.col("pos").alias("_order")
    )
    once = sink.apply_updates(target, keyed, ["v"])
    twice = sink.apply_updates(once, keyed, ["v"])
    expected = {"k1": 100, "k9": 900}
    for k, v, _ in rows:
        if v is None:
            expected.pop(k, None)
        else:
            expected[k] = v
    assert {r._id: r.v for r in once.collect()} == expected
    assert sorted(once.collect()) == sorted(twice.collect())


enriched_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=0, max_value=20),
        st.integers(min_value=-500, max_value=50_000).map(lambda c: c / 100),
    ),
    min_size=1,
    max_size=80,
)
