"""A hand-computed case: renames, deletes, a recreated customer, null fields, boundary
quantities and undecodable records, with the results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from shoptide.plans import capture, intake, orders
from tests.tables import at, ms, order_json, write_tables

SRC = {"db": "ecommerce", "table": "customers"}


def cust(cid, name, addr, card):
    # Names, addresses and card numbers here are made up for the test.
    return (cid, name, f"{cid}@example.test", addr, card, "gold")


def event(seq, op, before, after, minute, table="customers"):
    return (seq, op, before, after, {"db": "ecommerce", "table": table, "ts_ms": ms(minute)}, at(minute))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    c1 = cust("c1", "Ada", "1 Elm", "0000 0000 0000 0001")
    c1b = cust("c1", "Ada L", "9 Pine", "0000 0000 0000 0001")
    c2 = cust("c2", "Bo", "2 Oak", None)
    c3 = cust("c3", "Cy", None, "0003")
    c4 = cust("c4", "Di", "4 Fir", "0004")
    c4b = cust("c4", "Di", "5 Ash", "0004")
    requests = [
        ("o1", "c1", "p1", 1, at(11)),
        ("o2", "c2", "p2", 3, at(12)),
        ("o3", "c1", "p1", 0, at(13)),
        ("o4", "c1", "p1", -1, at(14)),
        ("o5", "c9", "p1", 1, at(15)),
        ("o6", "c3", "p1", 1, at(16)),
        ("o7", "c1", "p4", 2, at(17)),
        ("o8", "c1", "p1", 5, at(21)),
        ("o9", "c1", "p3", 1, at(22)),
        ("o10", "c2", "p1", 2, at(31)),
        ("o11", "c1", "p9", 1, at(32)),
    ]
    priced = {"o1": 19.99, "o2": 2.09, "o5": 19.99, "o6": 19.99, "o7": 0.0, "o8": 99.94, "o9": 1000.0, "o10": 39.98}
    log = []
    for offset, (oid, cid, pid, qty, ts) in enumerate(r for r in requests if r[0] in priced):
        log.append((oid, order_json(oid, priced[oid], pid, qty, cid), "demo.ecommerce.orders", 0, offset, ts))
    # Records that must not decode (made up for the test): cut-off JSON, a quoted amount,
    # a missing customer, a null value.
    log += [
        ("x1", '{"id":"x1","total_amount":5.0,"product_id"', "demo.ecommerce.orders", 1, 0, at(12)),
        ("x2", '{"id":"x2","total_amount":"5.00","product_id":"p1","product_quantity":1,"customer_id":"c1"}', "demo.ecommerce.orders", 1, 1, at(12)),
        ("x3", '{"id":"x3","total_amount":5.0,"product_id":"p1","product_quantity":1}', "demo.ecommerce.orders", 1, 2, at(12)),
        ("x4", None, "demo.ecommerce.orders", 1, 3, at(12)),
    ]
    rows = {
        "shop_products": [("p1", "Lamp", 19.99), ("p2", "Clip", 0.70), ("p3", "Lamp", 1000.00), ("p4", "Gift", None)],
        "shop_customers": [c1, c2, c3, c4],
        "customer_cdc": [
            event(20, "u", c1, c1b, 20),
            event(30, "d", c2, None, 30),
            event(30, "d", c2, None, 30),  # a redelivered copy
            event(40, "d", c4, None, 40),
            event(41, "c", None, c4b, 41),
            event(42, "x", None, c1, 42),  # an unknown op
            event(43, "u", c1, None, 43),  # an update without a row image
        ],
        "order_requests": requests,
        "order_log": log,
        "total_docs": [("c7", "c7", "Old", 1, 5.0), ("c1", "c1", "Ada", 1, 19.99)],
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), rows)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pricing_floors_to_cents(spark, base):
    got = {r.id: r.total_amount for r in intake.priced_orders(spark, base).collect()}
    assert got == {
        "o1": 19.99, "o2": 2.09, "o3": 0.0, "o4": -19.99, "o5": 19.99, "o6": 19.99,
        "o7": 0.0, "o8": 99.94, "o9": 1000.0, "o10": 39.98, "o11": None,
    }


def test_every_request_lands_once(spark, base):
    valid = {r.id for r in intake.valid_orders(spark, base).collect()}
    assert valid == {"o1", "o2", "o5", "o6", "o7", "o8", "o9", "o10"}
    clock = F.lit("2026-03-01 00:00:00").cast("timestamp")
    quantity = intake.dead_letters(spark, base, clock).collect()
    assert sorted(r.originalKey for r in quantity) == ["o3", "o4"]
    o4 = [r for r in quantity if r.originalKey == "o4"][0]
    assert json.loads(o4.original_payload) == {
        "id": "o4", "total_amount": -19.99, "product_id": "p1", "product_quantity": -1, "customer_id": "c1"
    }
    assert o4.error_message == "Product quantity of an order cannot be equal or lower than 0"
    assert o4.source == "orders-producer" and o4.error_timestamp == 1772323200000
    failures = intake.dead_letters_failures(spark, base, clock).collect()
    assert [(r.originalKey, r.original_payload) for r in failures] == [(None, "NOT-AVAILABLE")]
    counts = intake.intake_reconciliation(spark, base).collect()[0]
    assert (counts.requests, counts.orders, counts.quantity_rejects, counts.failures) == (11, 8, 2, 1)


def test_current_tables(spark, base):
    assert rows(capture.dimension_latest(spark, base), "id", "customer_address") == [
        ("c1", "9 Pine"), ("c3", None), ("c4", "5 Ash")
    ]
    masked = {r.id: r.card_number for r in capture.mask_field(spark, base).collect()}
    assert masked == {"c1": "**** **** **** ****", "c2": None, "c3": "**** **** **** ****", "c4": "**** **** **** ****"}


def test_history(spark, base):
    got = rows(capture.customer_history(spark, base), "id", "valid_from", "valid_to", "customer_name")
    assert got == [
        ("c1", 0, 20, "Ada"), ("c1", 20, None, "Ada L"), ("c2", 0, 30, "Bo"), ("c3", 0, None, "Cy"),
        ("c4", 0, 40, "Di"), ("c4", 41, None, "Di"),
    ]


def test_limit_filter_removes_exactly_the_limit(spark, base):
    assert {r.id for r in orders.orders_below_limit(spark, base).collect()} == {"o1", "o8"}


def test_decode_quarantines_bad_records(spark, base):
    assert {r.id for r in orders.order_log_decode(spark, base).collect()} == {
        "o1", "o2", "o5", "o6", "o7", "o8", "o9", "o10"
    }


def test_malformed_events_are_skipped(spark, base):
    assert rows(capture.cdc_skip_malformed(spark, base), "seq", "op") == [(20, "u"), (30, "d"), (40, "d"), (41, "c")]


def test_skipped_events_are_counted_and_explained(spark, base):
    assert capture.skipped_event_counts(spark, base) == {"customers": 2, "products": 0}
    got = rows(capture.skipped_change_events(spark, base), "table_name", "seq", "op", "reason")
    assert got == [("customers", 42, "x", "unknown op"), ("customers", 43, "u", "missing row image")]


def test_enrichment_can_fail_on_incomplete_matches(spark, base, tmp_path):
    from shoptide.operators.enrich import IncompleteRecordError

    with pytest.raises(IncompleteRecordError):
        orders.run_enrichment(spark, base, str(tmp_path / "e"), str(tmp_path / "d"), str(tmp_path / "q"), fail_on_incomplete=True)
    counts = orders.run_enrichment(spark, base, str(tmp_path / "e2"), str(tmp_path / "d2"), str(tmp_path / "q2"))
    assert counts == {"enriched": 3, "dead_letters": 2, "quarantined": 4}


def test_change_events_from_json_text(spark):
    from shoptide.operators import cdc
    from shoptide.schemas import CUSTOMER, CUSTOMER_COLUMNS
    from shoptide.sources.changes import parse_change_events

    good = {
        "seq": 7, "op": "u",
        "before": {"id": "c1", "customer_name": "Ada", "customer_email": None, "customer_address": "1 Elm",
                   "card_number": None, "level": "gold"},
        "after": {"id": "c1", "customer_name": "Ada L", "customer_email": None, "customer_address": "9 Pine",
                  "card_number": None, "level": "gold"},
        "source": {"db": "ecommerce", "table": "customers", "ts_ms": 1770000000000},
        "captured_at": "2026-02-02T01:00:00.000000Z",
    }
    # Made-up events; the last two texts are deliberately corrupt.
    texts = [json.dumps(good), '{"seq": 8, "op": "d", "before": {"id": "c2"}, "after": null, '
             '"source": {"db": "ecommerce", "table": "customers", "ts_ms": 1770000000001}}', "{not json", "[]"]
    events = parse_change_events(spark.createDataFrame([(t,) for t in texts], "value string"), CUSTOMER)
    assert [r._unreadable for r in events.orderBy(F.col("seq").asc_nulls_last()).collect()] == [False, False, True, True]
    unwrapped = cdc.unwrap(cdc.usable_events(events.filter("not _unreadable"), "ecommerce", "customers"), CUSTOMER_COLUMNS)
    assert sorted((r.seq, r.id, r.customer_name, r["__deleted"]) for r in unwrapped.collect()) == [
        (7, "c1", "Ada L", "false"), (8, "c2", None, "true")
    ]
    stamp = events.filter("seq = 7").select("captured_at").first()[0]
    assert stamp is not None
