"""Stream profile: decoding and validating sale-event records.

Each record's payload should be one JSON object carrying six required
fields.  Decoding keeps the JSON type of every field, because the rules
treat the number ``2.9`` (truncated to 2) differently from the string
``"2.9"`` (rejected).  All work stays in JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.batch_rules import finite_or_null

REQUIRED_EVENT_FIELDS = [
    "transaction_id",
    "customer_id",
    "region_id",
    "quantity",
    "amount",
    "event_time",
]

# Rejection reasons, first match wins in this order.
MALFORMED = "Malformed JSON"
MISSING_PREFIX = "Missing required fields: "
INVALID_VALUE = "Invalid quantity, amount or event_time"
NON_POSITIVE_QUANTITY = "Quantity must be greater than zero"
NEGATIVE_AMOUNT = "Amount cannot be negative"
DUPLICATE = "Duplicate transaction_id"

# A payload is wrapped as ``[payload,SENTINEL]`` before parsing: the JSON
# parser stops after the first complete value, so trailing text such as a
# second object would otherwise pass unnoticed.  Only a payload that is
# exactly one value leaves the sentinel as the array's second element.
_SENTINEL = '"\\u0000end-of-record"'
_SENTINEL_TEXT = "\0end-of-record"

_NUMBER_JSON = r"^-?[0-9]"
_PLAIN_VALUE = r'\s*:\s*("(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*)'
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]:]|[^\s"{}\[\]:,]++'
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def is_blank(payload: Column) -> Column:
    """Null, empty or only spaces: such records are skipped, not rejected."""
    return payload.isNull() | ~payload.rlike("[^ ]")


def written_value(name: str) -> Column:
    """The text of a top-level string or number exactly as the payload writes
    it (``82.00`` stays ``82.00``, a string keeps its quotes and escapes).

    Mostly one place in the payload can be meant.  Where a nested or repeated
    key has the same name, the payload is read token by token and the last value
    at the top level counts.
    """
    quoted = f'"{name}"'
    payload = F.col("payload")
    # A key that is written once needs neither a list of its places nor the tokens.
    once = F.octet_length(payload) - F.octet_length(F.replace(payload, F.lit(quoted))) <= len(quoted)
    only = F.nullif(F.regexp_extract(payload, f"{quoted}{_PLAIN_VALUE}", 1), F.lit(""))
    found = F.regexp_extract_all(payload, F.lit(f"{quoted}{_PLAIN_VALUE}"), F.lit(1))
    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("before"),
        F.lit(False).alias("named"),
        F.lit(None).cast("string").alias("value"),
    )

    def step(seen: Column, token: Column) -> Column:
        opens, closes = token.isin("{", "["), token.isin("}", "]")
        named = (token == ":") & (seen["depth"] == 1) & (seen["before"] == f'"{name}"')
        return F.struct(
            (seen["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            token.alias("before"),
            named.alias("named"),
            F.when(seen["named"], F.when(~opens, token)).otherwise(seen["value"]).alias("value"),
        )

    tokens = F.regexp_extract_all(payload, F.lit(_JSON_TOKEN), F.lit(0))
    at_top = F.aggregate(tokens, start, step, lambda seen: seen["value"])
    return F.when(once, only).when(F.size(found) > 1, at_top).otherwise(F.try_element_at(found, F.lit(1)))


def decode_events(records: DataFrame) -> DataFrame:
    """Decode non-blank records, keeping the records' own columns.

    Adds ``parse_ok``; the string values ``transaction_id``, ``customer_id``
    and ``region_id``; the JSON text of every required field
    (``<field>_json``); and the typed ``quantity`` (int, numbers truncated
    toward zero), ``amount`` (double), ``amount_text`` (as written) and
    ``event_time`` (UTC timestamp; no offset means UTC).

    Each stage is its own projection so that a value used several times by
    the next stage (the parsed document, a field's JSON text) is computed
    once per record rather than once per conditional branch.
    """
    kept = records.filter(~is_blank(F.col("payload")))
    wrapped = kept.select(
        "*",
        F.try_parse_json(
            F.concat(F.lit("["), F.col("payload"), F.lit("," + _SENTINEL + "]"))
        ).alias("_doc"),
    )
    doc = F.col("_doc")
    parse_ok = F.coalesce(
        F.col("payload").rlike(r"^\s*\{")
        & doc.isNotNull()
        & (F.try_variant_get(doc, "$[1]", "string") == _SENTINEL_TEXT)
        & F.try_variant_get(doc, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    step1 = wrapped.select(
        *records.columns, parse_ok.alias("parse_ok"), F.try_variant_get(doc, "$[0]", "variant").alias("_doc0")
    ).select(
        *records.columns,
        "parse_ok",
        F.when(F.col("parse_ok"), F.col("_doc0")).alias("_obj"),
    )
    values = step1.select(
        "*",
        *[
            F.try_variant_get(F.col("_obj"), f"$.{name}", "variant").alias(f"_var_{name}")
            for name in REQUIRED_EVENT_FIELDS
        ],
    )
    types = values.select("*", *[F.schema_of_variant(f"_var_{n}").alias(f"_type_{n}") for n in REQUIRED_EVENT_FIELDS])
    strings = types.select(
        "*",
        *[
            F.when(
                F.col(f"_type_{name}") == "STRING",
                F.try_variant_get(F.col(f"_var_{name}"), "$", "string"),
            ).alias(f"_str_{name}")
            for name in REQUIRED_EVENT_FIELDS
        ],
    )
    # Without a backslash in the payload, strings are their own JSON text
    # between quotes, which is much cheaper than encoding each.  The text of a
    # number comes from the payload, so a digit stands for it until then.
    plain = ~F.contains(F.col("payload"), F.lit("\\"))
    number = {n: F.col(f"_type_{n}").startswith("BIGINT") | F.col(f"_type_{n}").startswith("DECIMAL") for n in REQUIRED_EVENT_FIELDS}
    encoded = strings.select(
        "*",
        *[
            F.when(F.col(f"_str_{name}").isNotNull() & plain, F.concat(F.lit('"'), f"_str_{name}", F.lit('"')))
            .when(number[name], F.lit("0"))
            .otherwise(F.to_json(f"_var_{name}"))
            .alias(f"_enc_{name}")
            for name in REQUIRED_EVENT_FIELDS
        ],
    )
    texts = encoded.select(
        *records.columns,
        "parse_ok",
        *[f"_str_{name}" for name in REQUIRED_EVENT_FIELDS],
        *[
            F.coalesce(
                F.when(
                    F.col(f"_str_{name}").isNull() & F.col(f"_enc_{name}").rlike(_NUMBER_JSON), written_value(name)
                ),
                F.when(number[name], F.to_json(f"_var_{name}")).otherwise(F.col(f"_enc_{name}")),
            ).alias(f"{name}_json")
            for name in REQUIRED_EVENT_FIELDS
        ],
    )
    j = {name: F.col(f"{name}_json") for name in REQUIRED_EVENT_FIELDS}
    q_str, a_str, t_str = (F.col(f"_str_{n}") for n in ("quantity", "amount", "event_time"))
    quantity_number = F.when(
        j["quantity"].rlike(_NUMBER_JSON), j["quantity"].try_cast("double")
    ).when(q_str.rlike(_SIGNED_INT), q_str.try_cast("double"))
    amount_text = F.when(j["amount"].rlike(_NUMBER_JSON), j["amount"]).when(
        a_str.rlike(_NUMERIC_TEXT), F.trim(a_str)
    )
    event_time = F.when(t_str.rlike(_ISO_INSTANT), t_str.try_cast("timestamp"))
    typed = texts.select(
        *records.columns,
        "parse_ok",
        *[F.col(f"_str_{name}").alias(name) for name in ("transaction_id", "customer_id", "region_id")],
        *[j[name].alias(f"{name}_json") for name in REQUIRED_EVENT_FIELDS],
        quantity_number.alias("quantity_number"),
        amount_text.alias("amount_text"),
        event_time.alias("event_time"),
    )
    return typed.select(
        "*",
        finite_or_null(F.col("amount_text").try_cast("double")).alias("amount"),
    ).withColumn("quantity", F.col("quantity_number").try_cast("int"))


def _missing(name: str) -> Column:
    as_json = F.col(f"{name}_json")
    return as_json.isNull() | (as_json == "null") | (as_json == '""')


def validation_reason() -> Column:
    """First failing validation reason of a decoded record, null if it
    passes.  The duplicate check is applied separately, across records."""
    missing_names = F.array_compact(
        F.array(*[F.when(_missing(n), F.lit(n)) for n in sorted(REQUIRED_EVENT_FIELDS)])
    )
    return (
        F.when(~F.col("parse_ok"), F.lit(MALFORMED))
        .when(
            F.size(missing_names) > 0,
            F.concat(F.lit(MISSING_PREFIX), F.concat_ws(", ", missing_names)),
        )
        .when(F.col("quantity_number").isNull(), F.lit(INVALID_VALUE))
        .when(F.col("quantity_number") < 1, F.lit(NON_POSITIVE_QUANTITY))
        .when(F.col("quantity").isNull(), F.lit(INVALID_VALUE))
        .when(F.col("amount").isNull(), F.lit(INVALID_VALUE))
        .when(F.col("amount") < 0, F.lit(NEGATIVE_AMOUNT))
        .when(F.col("event_time").isNull(), F.lit(INVALID_VALUE))
    )


# Seconds since 1970 of the first instant of year 1 and of year 10000.
_YEAR_1, _YEAR_10000 = -62135596800, 253402300800


def with_epoch_times(decoded: DataFrame) -> DataFrame:
    """Decoded records whose ``event_time`` may also be a JSON number: seconds
    since 1970-01-01 00:00 UTC.  Digits beyond microseconds are dropped;
    numbers outside the years 1 to 9999 stay invalid."""
    written = F.when(F.col("event_time_json").rlike(_NUMBER_JSON), F.col("event_time_json"))
    seconds = F.regexp_replace(written, r"(\.[0-9]{6})[0-9]+$", "$1").try_cast("decimal(38,12)")
    inside = (seconds >= _YEAR_1) & (seconds < _YEAR_10000)
    instant = F.timestamp_micros(F.when(inside, seconds * 1_000_000).cast("bigint"))
    return decoded.withColumn("event_time", F.coalesce("event_time", instant))


def all_fields_present() -> Column:
    """Producer-side completeness: one JSON object with all six fields
    present, not null and not empty text; values are not checked."""
    ok = F.col("parse_ok")
    for name in REQUIRED_EVENT_FIELDS:
        ok = ok & ~_missing(name)
    return F.coalesce(ok, F.lit(False))
