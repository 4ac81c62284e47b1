"""Validate messages against the declared envelope schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.envelopes import (
    ENVELOPE_FIELDS,
    ROW_OPS,
    affected_row_image,
    with_envelope,
    with_json_object,
)
from tickloom.operators.offsets import count_distinct_records, offset_bucket
from tickloom.sources.tables import PARTITION_KEY

_AMOUNT_FIELDS = ("price", "volume")
_SECTIONS = [
    name for name, schema in ENVELOPE_FIELDS.items() if not isinstance(schema, str)
]

# Substrings that show a number, as rendered by Spark, was written with a fraction or an exponent.
_FLOAT_MARKERS = (".", "e", "E", "Infinity")


def with_rejection_reason(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Add ``reason``: the first check that a record fails, or null. Tombstones are valid."""
    envelope = F.col("envelope")
    image = affected_row_image(envelope)
    decoded = with_envelope(
        records, "before", "after", "op", "source.name", wrapped=wrapped
    )

    # An amount of the wrong type parses as null, just like a missing one. To distinguish them,
    # re-parse only the few messages with a null amount, reading the amounts as strings.
    ambiguous_json = F.when(
        image["price"].isNull() | image["volume"].isNull(), F.col("msg_value")
    )
    image_schemas = dict.fromkeys(
        ("before", "after"), dict.fromkeys(_AMOUNT_FIELDS, "string")
    )
    schema = {**image_schemas, "op": "string"}
    decoded = with_json_object(
        decoded, "text", ambiguous_json, {"payload": schema} if wrapped else schema
    )
    raw_image = affected_row_image(F.col("text.payload" if wrapped else "text"))
    bad_price, bad_volume = (
        image[name].isNull() & raw_image[name].isNotNull() for name in _AMOUNT_FIELDS
    )

    reason = (
        F.when(F.col("msg_value").isNull(), None)
        .when(F.col("is_malformed"), "malformed")
        .when(envelope.isNull(), "no_envelope")
        .when(envelope["op"].isNull() | ~envelope["op"].isin(*ROW_OPS), "bad_op")
        .when(envelope["source"]["name"].isNull(), "no_source")
        .when(image["datetime_created"].isNull(), "no_key")
        .when(bad_price | bad_volume, "bad_value")
    )
    return decoded.select(*records.columns, reason.alias("reason"))


def _json_type(text: Column) -> Column:
    """Infer a value's JSON type from its text. String values must be prefixed with a space."""
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(" "), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(F.greatest(*map(text.contains, _FLOAT_MARKERS)), "fraction")
        .otherwise("integer")
    )


def profile_envelope_fields(records: DataFrame, wrapped: bool = True) -> DataFrame:
    """Profile the fields in each envelope section: JSON types, counts and first/last seen times.

    Nearly all records share a few shapes (field names and types), so records are counted per shape
    and only the distinct shapes are exploded into fields.
    """
    # Parsed as text, the string "7" and the number 7 are identical. Adding a space after every
    # quote is harmless between tokens and gives each string, including keys, a leading space.
    marked_json = F.replace(F.col("msg_value").cast("string"), F.lit('"'), F.lit('" '))
    schema = {f" {section}": "map<string, string>" for section in _SECTIONS}
    parsed = with_json_object(
        records, "text", marked_json, {" payload": schema} if wrapped else schema
    )
    envelope = F.col("text")[" payload"] if wrapped else F.col("text")

    def infer_section_shape(section: str) -> Column:
        fields = envelope[f" {section}"]
        return F.struct(
            F.lit(section).alias("section"),
            F.map_keys(fields).alias("name"),
            F.transform(F.map_values(fields), _json_type).alias("json_type"),
        )

    shape = F.array(*map(infer_section_shape, _SECTIONS)).alias("shape")
    bucket_stats = parsed.groupBy(
        offset_bucket("msg_offset"), *PARTITION_KEY, shape
    ).agg(
        count_distinct_records().alias("record_count"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    agg_exprs = [
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    shape_stats = bucket_stats.groupBy("shape").agg(*agg_exprs)
    fields = shape_stats.select("*", F.inline("shape")).select(
        "section",
        F.inline(F.array_distinct(F.arrays_zip("name", "json_type"))),
        *("record_count", "first_seen", "last_seen"),
    )
    name = F.replace(F.substr("name", F.lit(2)), F.lit('" '), F.lit('"'))
    declared_paths = [
        f"{section}.{field}"
        for section in _SECTIONS
        for field in ENVELOPE_FIELDS[section]
    ]
    is_declared = (
        F.concat_ws(".", "section", name).isin(declared_paths).alias("declared")
    )
    return fields.groupBy(
        "section", name.alias("field_name"), "json_type", is_declared
    ).agg(*agg_exprs)
