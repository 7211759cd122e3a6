"""Strict decoding of order payloads equals a plain model of the rule on generated JSON,
including wrong types, missing fields, nulls, cut-off text and non-objects."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.sources.topic import decode_orders, quarantined

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MISSING = object()

any_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=6),
    st.just(MISSING),
)
field = {
    "id": st.one_of(st.text(min_size=1, max_size=12), any_value),
    "total_amount": st.one_of(st.integers(-5000, 5000).map(lambda c: c / 100), any_value),
    "product_id": st.one_of(st.text(min_size=1, max_size=8), any_value),
    "product_quantity": st.one_of(st.integers(-1, 5), any_value),
    "customer_id": st.one_of(st.text(min_size=1, max_size=10), any_value),
}


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "cut", "array", "null"]))
    if kind == "null":
        return None
    obj = {k: draw(v) for k, v in field.items()}
    obj = {k: v for k, v in obj.items() if v is not MISSING}
    text = json.dumps(obj if kind != "array" else [obj], separators=(",", ":"))
    if kind == "cut":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    return text


def model(text):
    """The decode rule in plain Python: the typed order, or None when it does not decode."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    ok = (
        all(isinstance(obj.get(k), str) for k in ("id", "product_id", "customer_id"))
        and (is_int(obj.get("total_amount")) or isinstance(obj.get("total_amount"), float))
        and is_int(obj.get("product_quantity"))
        and INT_MIN <= obj["product_quantity"] <= INT_MAX
    )
    if not ok:
        return None
    return (obj["id"], float(obj["total_amount"]), obj["product_id"], obj["product_quantity"], obj["customer_id"])


@settings(max_examples=6, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=120))
def test_decode_matches_model(spark, texts):
    # Generated payloads, some deliberately corrupt, made up for the test.
    rows = [(f"k{i}", t, "t", 0, i) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
    got = {
        r.offset: (r.id, r.total_amount, r.product_id, r.product_quantity, r.customer_id)
        for r in decode_orders(records).collect()
    }
    expected = {i: model(t) for i, t in enumerate(texts) if model(t) is not None}
    assert got == expected
    set_aside = {r.offset for r in quarantined(records).collect()}
    assert set_aside == set(range(len(texts))) - set(expected)
    assert records.count() == len(got) + len(set_aside)


def test_text_around_an_order_keeps_it_from_decoding(spark):
    # Made-up payloads: an order, and the same with text before or after it.
    order = '{"id":"a","total_amount":1.5,"product_id":"p","product_quantity":1,"customer_id":"c"}'
    tails = ["] trailing", '],[{"id":"b"}', "]", ",", "," + order, " trailing", order, ',{"_end":"1"}', ',{"_end":"1"}]', "}"]
    texts = [order, f" {order}\n", *[order + tail for tail in tails], f"[{order}]", f"x{order}", "null", "1", ""]
    records = spark.createDataFrame(
        [(f"k{i}", t, "t", 0, i) for i, t in enumerate(texts)], "key string, value string, topic string, partition int, offset long"
    )
    assert sorted(r.offset for r in decode_orders(records).collect()) == [0, 1]
    reasons = {r.offset: r.reason for r in quarantined(records).collect()}
    assert sorted(reasons) == [*range(2, len(texts))] and set(reasons.values()) == {"not a JSON object"}
