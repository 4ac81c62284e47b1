"""Recover ticks from records that have only formatting errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import from_micros
from tickloom.operators.envelopes import (
    CREATE,
    ROW_IMAGE_FIELDS,
    SNAPSHOT_READ,
    UPDATE,
    with_envelope,
)
from tickloom.sources.tables import RECORD_KEY

_OPS = [CREATE, SNAPSHOT_READ, UPDATE]
_UPPER_CASE_OPS = [op.upper() for op in _OPS]

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\z"


def repair_ticks(records: DataFrame) -> DataFrame:
    """Return a tick for each distinct record of a wrapped feed that is valid only after repair.

    Four errors are repaired: a missing payload wrapper, an uppercase op, an ISO timestamp string
    with six fractional digits, and a fractional or quoted price or volume. Prices and volumes are
    rounded half away from zero. No other repairs are attempted.
    """
    op = _variant_field("op")
    server = _variant_field("source.name")
    price, volume, raw_time = (
        _variant_field(f"after.{name}") for name in ROW_IMAGE_FIELDS
    )
    iso_time = F.when(
        _is_string_matching(raw_time, _TIMESTAMP_PATTERN), _as_string(raw_time)
    )
    event_time = F.coalesce(
        from_micros(_as_integer(raw_time)), iso_time.try_cast("timestamp_ntz")
    )

    is_valid = (_variant_type(op) == "STRING") & _as_string(op).isin(
        _OPS + _UPPER_CASE_OPS
    )
    is_valid &= (_variant_type(server) == "STRING") & event_time.isNotNull()
    was_repaired = (
        F.col("is_bare") | _as_string(op).isin(_UPPER_CASE_OPS) | iso_time.isNotNull()
    )
    for amount in price, volume:
        is_valid &= _as_string(amount).isNull() | _as_rounded_int(amount).isNotNull()
        was_repaired |= _as_string(amount).isNotNull() & _as_integer(amount).isNull()

    repaired = _parse_repair_candidates(records).filter(is_valid & was_repaired)
    return repaired.select(
        *RECORD_KEY,
        F.lower(_as_string(op)).alias("op"),
        _as_string(server).alias("server_name"),
        _as_rounded_int(price).alias("price"),
        _as_rounded_int(volume).alias("volume"),
        event_time.alias("datetime_created"),
        _as_integer(_variant_field("source.lsn")).alias("lsn"),
    ).distinct()


def _parse_repair_candidates(records: DataFrame) -> DataFrame:
    """Reparse the few records that may need repair as variants, preserving their JSON types."""
    envelope = F.col("envelope")
    is_unwrapped = envelope.isNull()
    has_nulls = F.greatest(
        *(envelope["after"][name].isNull() for name in ROW_IMAGE_FIELDS)
    )
    may_need_repair = envelope["op"].isin(_UPPER_CASE_OPS) | (
        envelope["op"].isin(_OPS) & has_nulls
    )
    decoded = with_envelope(
        records.filter(F.col("msg_value").isNotNull()), "op", "after"
    )
    candidates = decoded.filter(
        ~F.col("is_malformed") & (is_unwrapped | may_need_repair)
    )

    message = F.try_parse_json(F.col("msg_value").cast("string"))
    payload = F.try_variant_get(message, "$.payload", "variant")
    # The generator prevents each downstream filter from reparsing the message.
    raw_envelope = F.explode(F.array(F.when(is_unwrapped, message).otherwise(payload)))
    return candidates.select(
        *RECORD_KEY, is_unwrapped.alias("is_bare"), raw_envelope.alias("written")
    )


def _variant_field(path: str) -> Column:
    return F.try_variant_get("written", f"$.{path}", "variant")


def _variant_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _as_string(field: Column) -> Column:
    return field.try_cast("string")


def _is_string_matching(field: Column, pattern: str) -> Column:
    return (_variant_type(field) == "STRING") & _as_string(field).rlike(pattern)


def _as_integer(field: Column) -> Column:
    return F.when(_variant_type(field) == "BIGINT", field.try_cast("bigint"))


def _as_rounded_int(field: Column) -> Column:
    """Round a number or numeric string to a 32-bit integer, or null if invalid or out of range."""
    is_number = _variant_type(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_number |= _is_string_matching(field, _NUMBER_PATTERN)
    return F.when(
        is_number, _as_string(field).try_cast("decimal(11,0)").try_cast("int")
    )
