"""Event validation and deduplication on hand-built records."""

import json

from tillflow.functions.event_rules import decode_events

BASE = {
    "transaction_id": "E1",
    "customer_id": "C1",
    "region_id": "R1",
    "quantity": 2,
    "amount": 10.5,
    "event_time": "2024-01-01T10:00:00Z",
}


def records(spark, payloads):
    rows = [(i + 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "event_seq long, payload string").selectExpr(
        "event_seq", "current_timestamp() AS received_at", "payload"
    )


def event(**changes):
    body = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body)


def test_only_strings_with_escapes_are_encoded_again(spark):
    # Made-up payloads: plain strings, escapes, a raw control character, and numbers as ids.
    payloads = {
        1: '{"transaction_id":"E1","customer_id":"\u6f22 x","amount":82.00}',
        2: '{"transaction_id":"a\\"b\\\\c\\u0041","amount":"82.00"}',
        3: '{"transaction_id":"a\tb"}',
        4: '{"transaction_id":7.0,"more":{"transaction_id":8}}',
    }
    rows = decode_events(spark.createDataFrame(list(payloads.items()), "event_seq long, payload string"))
    found = {r["event_seq"]: r for r in rows.collect()}
    assert (found[1]["transaction_id_json"], found[1]["customer_id_json"]) == ('"E1"', '"\u6f22 x"')
    assert (found[1]["amount_json"], found[1]["amount_text"]) == ("82.00", "82.00")
    assert (found[2]["transaction_id"], found[2]["transaction_id_json"]) == ('a"b\\cA', '"a\\"b\\\\cA"')
    assert not found[3]["parse_ok"]
    assert (found[4]["transaction_id"], found[4]["transaction_id_json"]) == (None, "7.0")
    # One place encodes each field: the branch for escapes.
    assert "contains(payload" in rows._jdf.queryExecution().optimizedPlan().toString().lower()
