"""Tests for decoding and validating individual messages.

All messages are synthetic, including the deliberately malformed ones.
"""

from __future__ import annotations

import json

import pytest

from tests.awkward import MISTYPED_VALUES
from tests.support import (
    START,
    assert_rows,
    time_at,
    make_envelope,
    image,
    make_insert_message,
    records,
    wrap,
)
from tickloom.functions.times import to_micros
from tickloom.operators import envelopes, validation
from tickloom.operators.recovery import repair_ticks

VALID_MESSAGE = make_insert_message(START, 1000)
MALFORMED_MESSAGES = [
    b"",
    b"plain text",
    b"null",
    b"[" + VALID_MESSAGE + b"]",
    VALID_MESSAGE[:-1],
    VALID_MESSAGE + b"}",
    VALID_MESSAGE + b" trailing",
    VALID_MESSAGE + VALID_MESSAGE,
    VALID_MESSAGE + b'],"x":[1',
    VALID_MESSAGE + b'],"_complete":true} junk',
    VALID_MESSAGE + b',{"_end":0}] junk',
    VALID_MESSAGE + b"]",
    VALID_MESSAGE + b"," + VALID_MESSAGE,
    VALID_MESSAGE.replace(b'"', b"'"),
    VALID_MESSAGE.replace(b"1000", b"NaN"),
    VALID_MESSAGE.replace(b"alpha", b"al\xffha"),
]


def test_decode_ticks_reads_after_image_for_any_operation(spark):
    messages = [
        wrap(make_envelope(op, after=image(time_at(0, 0, 1), 7, 8), lsn=9))
        for op in "curdm"
    ]
    expected = [
        ("alpha", 0, offset, START, "alpha", 7, 8, time_at(0, 0, 1), 9)
        for offset in range(5)
    ]
    assert_rows(envelopes.decode_ticks(records(spark, messages)), expected)


def test_decode_ticks_skips_deletes_tombstones_and_malformed_messages(spark):
    delete_message = wrap(make_envelope("d", before=image(START)))
    invalid_time_message = wrap(
        make_envelope(after={"price": 1, "datetime_created": "today"})
    )
    messages = [delete_message, None, invalid_time_message, *MALFORMED_MESSAGES]
    assert_rows(envelopes.decode_ticks(records(spark, messages)), [])


def test_decode_ticks_supports_full_int64_timestamp_range(spark):
    timestamps = [-(2**63), -(2**62), 2**62, 2**63 - 1]
    messages = [
        wrap(make_envelope(after={"datetime_created": ts})) for ts in timestamps
    ]
    ticks = envelopes.decode_ticks(records(spark, messages))
    assert_rows(ticks.select(to_micros("datetime_created")), zip(timestamps))


def test_repair_ticks_fixes_only_supported_format_errors(spark):
    def make_message(op="c", server="alpha", **overrides) -> bytes:
        return wrap(make_envelope(op, after=image(START) | overrides, server=server))

    expected_repairs = {
        json.dumps(make_envelope(after=image(START)) | {"payload": 5}).encode(): (
            "c",
            1000,
            1,
            START,
        ),
        make_message("U", price=None): ("u", None, 1, START),
        make_message(datetime_created="2024-11-04T10:00:00.000001"): (
            "c",
            1000,
            1,
            time_at(0, 0, 1),
        ),
        make_message(price=-2.5, volume=1e3): ("c", -3, 1000, START),
        make_message(price="007", volume="2." + "4" + "9" * 50): ("c", 7, 2, START),
        make_message(price=2147483647.4): ("c", 2147483647, 1, START),
        make_message().replace(b"1000", b"15E-1"): ("c", 2, 1, START),
    }
    skipped_messages = [
        *(
            VALID_MESSAGE,
            None,
            make_message(price=None),
            make_message("D"),
            make_message("C", server=7),
            make_message("C")[:-1],
        ),
        *(make_message("C", price=value) for value in (2147483647.5, 2**31, True, [])),
        *(make_message("C", price=value) for value in ("1e3", "1.", " 1", "1\n")),
        *(
            make_message(datetime_created=value)
            for value in ("2024-02-30T10:00:00.000000", "2024-11-04", 1.5)
        ),
    ]
    records_df = records(spark, [*expected_repairs, *skipped_messages])
    actual = repair_ticks(records_df.union(records_df))
    assert_rows(
        actual.select("op", "price", "volume", "datetime_created"),
        expected_repairs.values(),
    )


def test_mistyped_field_decodes_to_null_without_affecting_other_fields(spark):
    ticks = envelopes.decode_ticks(
        records(
            spark, [make_insert_message(START, price, 5) for price in MISTYPED_VALUES]
        )
    )
    actual = ticks.select("price", "volume", "datetime_created", "lsn")
    assert_rows(actual, [(None, 1, START, 5)] * len(MISTYPED_VALUES))


def test_decode_ticks_ignores_json_formatting_and_unknown_fields(spark):
    event = make_envelope(after={**image(START), "Price": 1, "fee": {"price": 2}})
    message = json.dumps(
        {"payload": event, "note": "x" * 100_000}, indent=2, sort_keys=True
    )
    ticks = envelopes.decode_ticks(records(spark, [f"\n {message} \n".encode()]))
    assert_rows(ticks.select("price", "datetime_created"), [(1000, START)])


@pytest.mark.parametrize(("wrapped", "offset"), [(True, 0), (False, 1)])
def test_decode_ticks_reads_only_configured_envelope_format(spark, wrapped, offset):
    unwrapped_message = json.dumps(make_envelope(after=image(START))).encode()
    ticks = envelopes.decode_ticks(
        records(spark, [VALID_MESSAGE, unwrapped_message]), wrapped
    )
    assert_rows(ticks.select("msg_offset"), [(offset,)])


def test_decode_changes_requires_operation_server_row_image_and_lsn(spark):
    row = image(START, 5, 6)
    events = [
        make_envelope("d", before=row),
        make_envelope("d", after=row),
        make_envelope("C", after=row),
        make_envelope(after=row, server=None),
        make_envelope(after=row, lsn=None),
    ]
    changes = envelopes.decode_changes(records(spark, map(wrap, events)))
    actual = changes.select("msg_offset", "datetime_created", "price", "old_price")
    assert_rows(actual, [(0, START, None, 5)])


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        VALID_MESSAGE: None,
        None: None,
        make_insert_message(START, None): None,
        wrap(make_envelope("d", before=image(START), after=image(START, "7"))): None,
        **dict.fromkeys(MALFORMED_MESSAGES, "malformed"),
        b'{"payload": [1]}': "no_envelope",
        wrap(make_envelope("C", server=None)): "bad_op",
        wrap(make_envelope(server=None)): "no_source",
        wrap(make_envelope("d", after=image(START))): "no_key",
        **{make_insert_message(START, price): "bad_value" for price in MISTYPED_VALUES},
    }
    validated_df = validation.with_rejection_reason(records(spark, expected_reasons))
    assert_rows(validated_df.select("msg_value", "reason"), expected_reasons.items())


def test_field_profile_distinguishes_all_json_types(spark):
    literals_by_type = {
        "null": ["null"],
        "boolean": ["true", "false"],
        "integer": ["0", "-0", "-12", "9" * 50],
        "fraction": ["1.0", "1e2", "-1E-2", "1e999"],
        "string": ['"7"', '""', '"null"', '"{\\"a\\": 1}"'],
        "array": ["[]", '[{"a": 1}]'],
        "object": ["{}"],
    }
    template = '{"payload": {"after": {"price": %s}, "source": 5}}'
    messages = [
        (template % literal).encode()
        for literals in literals_by_type.values()
        for literal in literals
    ]
    expected = [
        ("after", "price", json_type, True, len(literals), START, START)
        for json_type, literals in literals_by_type.items()
    ]
    assert_rows(validation.profile_envelope_fields(records(spark, messages)), expected)
