"""Decode CDC events from message bytes into envelopes, ticks and row changes.

All transformations are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import from_micros
from tickloom.sources.tables import CHANGE_KEY, RECORD_KEY

FieldTypes = Mapping[str, "str | Members"]

# Change event schema. Row image timestamps are in epoch microseconds.
ROW_IMAGE_FIELDS = {"price": "int", "volume": "int", "datetime_created": "bigint"}
ENVELOPE_FIELDS = {
    "before": ROW_IMAGE_FIELDS,
    "after": ROW_IMAGE_FIELDS,
    "source": {
        "version": "string",
        "connector": "string",
        "name": "string",
        "ts_ms": "bigint",
        "snapshot": "string",
        "db": "string",
        "sequence": "string",
        "ts_us": "bigint",
        "ts_ns": "bigint",
        "schema": "string",
        "table": "string",
        "txId": "bigint",
        "lsn": "bigint",
        "xmin": "bigint",
    },
    "transaction": {
        "id": "string",
        "total_order": "bigint",
        "data_collection_order": "bigint",
    },
    "op": "string",
    "ts_ms": "bigint",
    "ts_us": "bigint",
    "ts_ns": "bigint",
}

# The ``op`` codes of row-level events.
CREATE, SNAPSHOT_READ, UPDATE, DELETE = ROW_OPS = ("c", "r", "u", "d")

TICK_FIELD_PATHS = ("after", "source.name", "source.lsn")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to each message for parsing. Random, so a producer cannot forge the end of the frame.
_END_SENTINEL = secrets.randbits(59)


def struct_type(field_types: FieldTypes) -> str:
    """Build the Spark DDL struct type for a JSON object with the given fields."""
    fields = (
        f"`{name}`: {data_type if isinstance(data_type, str) else struct_type(data_type)}"
        for name, data_type in field_types.items()
    )
    return f"struct<{', '.join(fields)}>"


def select_envelope_fields(*paths: str) -> FieldTypes:
    """Prune the envelope schema to the given paths, such as ``after`` or ``source.lsn``."""
    field_types: dict = {}
    for path in paths:
        section, _, field = path.partition(".")
        if field:
            field_types[section] = {
                **field_types.get(section, {}),
                field: ENVELOPE_FIELDS[section][field],
            }
        else:
            field_types[section] = ENVELOPE_FIELDS[section]
    return field_types


def with_json_object(
    df: DataFrame, output_col: str, message: Column, field_types: FieldTypes
) -> DataFrame:
    """Parse ``message`` into the struct column ``output_col``.

    The struct is null unless the message is exactly one complete UTF-8 JSON object. A field with
    the wrong type becomes null without affecting other fields; unknown fields are ignored.
    """
    # from_json ignores trailing content and returns partial results on a syntax error. Wrapping
    # the message in an array detects both: either stops the sentinel parsing as the second element.
    text = F.try_validate_utf8(message.cast("string"))
    framed_json = F.concat(F.lit("["), text, F.lit(f',{{"_end":{_END_SENTINEL}}}]'))
    element_type = struct_type({**field_types, "_end": "bigint"})
    frame = F.from_json(framed_json, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
    # The explode blocks predicate pushdown, which would re-parse the message for each filter.
    parsed = df.withColumn("_frame", F.explode(F.array(frame)))
    is_complete = (F.size("_frame") == 2) & (
        F.get("_frame", 1)["_end"] == _END_SENTINEL
    )
    value = F.when(is_complete, F.get("_frame", 0).dropFields("_end"))
    return parsed.withColumn(output_col, value).drop("_frame")


def with_envelope(records: DataFrame, *paths: str, wrapped: bool = True) -> DataFrame:
    """Add an ``envelope`` struct containing only the given paths, and an ``is_malformed`` flag.

    The envelope is null for tombstones, malformed values and, if ``wrapped``, messages with no
    ``payload``. Tombstones are not flagged as malformed.
    """
    field_types = (
        {"payload": select_envelope_fields(*paths)}
        if wrapped
        else select_envelope_fields(*paths)
    )
    value = F.col("msg_value")
    message = F.col("message")
    return with_json_object(records, "message", value, field_types).select(
        *records.columns,
        (message["payload"] if wrapped else message).alias("envelope"),
        (value.isNotNull() & message.isNull()).alias("is_malformed"),
    )


def after_image_columns() -> list[Column]:
    """Return the price, volume and UTC timestamp columns of the envelope's after-image."""
    return [
        F.col("envelope.after.price"),
        F.col("envelope.after.volume"),
        from_micros("envelope.after.datetime_created").alias("datetime_created"),
    ]


def tick_columns() -> list[Column]:
    """Return the tick columns of an envelope parsed with ``TICK_FIELD_PATHS``.

    The timestamp is null if the envelope contains no tick.
    """
    source = F.col("envelope.source")
    return [
        source["name"].alias("server_name"),
        *after_image_columns(),
        source["lsn"].alias("lsn"),
    ]


def affected_row_image(envelope: Column) -> Column:
    """Return the affected row's image: ``before`` for a delete, otherwise ``after``."""
    return F.when(envelope["op"] == DELETE, envelope["before"]).otherwise(
        envelope["after"]
    )


def decode_ticks(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Decode one tick per record whose after-image has a timestamp, regardless of operation."""
    decoded = with_envelope(records, *TICK_FIELD_PATHS, wrapped=wrapped)
    ticks = decoded.select(*RECORD_KEY, "broker_ts", *tick_columns())
    return ticks.filter(F.col("datetime_created").isNotNull())


def decode_changes(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Decode one change per record that has a row-level operation, server, row time and LSN.

    ``price`` and ``volume`` come from the after-image, ``old_price`` and ``old_volume`` from the
    before-image. The result is not deduplicated.
    """
    paths = (
        *TICK_FIELD_PATHS,
        *(
            "before",
            "op",
            "source.ts_ms",
            "source.txId",
            "transaction.data_collection_order",
        ),
    )
    envelope = F.col("envelope")
    changes = with_envelope(records, *paths, wrapped=wrapped).select(
        *RECORD_KEY,
        envelope["source"]["name"].alias("server_name"),
        from_micros(affected_row_image(envelope)["datetime_created"]).alias(
            "datetime_created"
        ),
        "envelope.source.lsn",
        "envelope.op",
        "envelope.after.price",
        "envelope.after.volume",
        envelope["before"]["price"].alias("old_price"),
        envelope["before"]["volume"].alias("old_volume"),
        envelope["before"].isNotNull().alias("has_before"),
        envelope["source"]["ts_ms"].alias("committed_ms"),
        envelope["source"]["txId"].alias("tx_id"),
        envelope["transaction"]["data_collection_order"].alias("tx_order"),
    )
    return changes.filter(F.col("op").isin(*ROW_OPS)).dropna(subset=CHANGE_KEY)


def decode_row_images(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Return each record's broker position with its before- and after-images as structs."""
    decoded = with_envelope(records, "before", "after", wrapped=wrapped)
    return decoded.select(*RECORD_KEY, "envelope.before", "envelope.after")


def decode_change_log(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Flatten each record into a row with one column per field in the envelope schema.

    Image fields are prefixed with ``before_`` or ``after_``, with timestamps in UTC. Capture
    times are prefixed with ``operation_`` to distinguish them from the commit times in ``source``.
    """

    def flatten_image_field(image: str, field: str) -> Column:
        value = F.col(f"{image}.{field}")
        converted = from_micros(value) if field == "datetime_created" else value
        return converted.alias(f"{image}_{field}")

    envelopes = with_envelope(records, *ENVELOPE_FIELDS, wrapped=wrapped).select(
        "envelope.*"
    )
    return envelopes.select(
        *(
            flatten_image_field(image, field)
            for image in ("before", "after")
            for field in ROW_IMAGE_FIELDS
        ),
        "source.*",
        "transaction.*",
        "op",
        *(
            F.col(name).alias(f"operation_{name}")
            for name in ("ts_ms", "ts_us", "ts_ns")
        ),
    )


def decode_any_format(records: DataFrame) -> DataFrame:
    """Decode the key and value of each record, auto-detecting the message format (``form``)."""
    value_fields = select_envelope_fields("op", "after")
    key_fields = {"datetime_created": "bigint"}
    parsed = with_json_object(
        records, "value", F.col("msg_value"), {"payload": value_fields, **value_fields}
    )
    parsed = with_json_object(
        parsed, "key", F.col("msg_key"), {"payload": key_fields, **key_fields}
    )
    message_format = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(F.col("value").isNull(), "malformed")
        .when(F.col("value.payload").isNotNull(), "wrapped")
        .otherwise("bare")
    )
    envelope = F.coalesce("value.payload", F.col("value").dropFields("payload"))
    key_time = from_micros(
        F.coalesce("key.payload.datetime_created", "key.datetime_created")
    )
    return parsed.withColumn("envelope", envelope).select(
        *RECORD_KEY,
        message_format.alias("form"),
        "envelope.op",
        key_time.alias("key_time"),
        *after_image_columns(),
    )
