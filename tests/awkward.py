"""Generators for small test datasets and tick series with frequent edge cases.

All rows and messages are synthetic, including the deliberately malformed ones.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    INT_MAX,
    INT_MIN,
    Tick,
    time_at,
    make_envelope,
    image,
    make_kafka_record,
    make_tick,
    wrap,
)
from tickloom.functions.times import EPOCH, duration_micros

# Generated LSNs and offsets cluster around multiples of this block size.
BLOCK = 2**22
HOT_ROWS = 30_000

SERVER_TIME_ZONES = {
    "alpha": "America/New_York",
    "Alpha": "Asia/Kathmandu",
    "beta": "+01:00",
    "gamma": "europe/berlin",
    "delta": None,
}
SERVERS = [*SERVER_TIME_ZONES, "unlisted"]

# The end of DST in New York, midnight in Tehran and in UTC, and the query parameter values.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 11, 3, 6),
    datetime(2024, 11, 3, 20, 30),
    datetime(2024, 11, 4),
    datetime(2024, 11, 4, 9, 5),
    datetime(2024, 11, 4, 10, 5),
    datetime(2024, 11, 6),
]

MISTYPED_VALUES = [1.5, 100.0, "7", 2**33, 10**30, True, [1], {"price": 1}]
MALFORMED_MESSAGES = [
    b"",
    b"  ",
    b"plain text",
    b"null",
    b"[1, 2]",
    b"{}",
    b'{"payload": 5}',
    b"\xff\xfe\x00",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, default, *alternatives, chance: float = 0.15):
        return self.pick(alternatives) if self.random.random() < chance else default

    def server(self) -> str:
        return self.sometimes("alpha", *SERVERS, chance=0.6)

    def time(self) -> datetime:
        return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(
            minutes=self.pick([-60, -30, -1, 0, 0, 0, 5, 30, 59, 60]),
            seconds=self.sometimes(0, 1, 30, 59, chance=0.4),
            microseconds=self.sometimes(0, -1, 1, 500_000, chance=0.4),
        )

    def price(self) -> int | None:
        base_price = self.sometimes(self.random.randint(96, 104), None, 0, -7, 250)
        return self.sometimes(base_price, INT_MIN, INT_MAX, chance=0.01)

    def volume(self) -> int | None:
        return self.sometimes(self.random.randint(1, 3), None, 0, -5, INT_MAX)

    def lsn(self) -> int | None:
        position = self.random.randint(1, 4) * BLOCK + self.random.randint(-3, 2)
        return self.sometimes(position, None, chance=0.08)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def ticks(self) -> list[tuple]:
        rows = [
            (self.server(), self.price(), self.volume(), self.time(), self.lsn())
            for _ in range(700)
        ]
        rows += [("beta", None, None, EPOCH, 1), ("unpriced", None, 1, self.time(), 1)]
        rows += [("single", 100, 1, self.time(), 1)]
        return self.with_repeats(rows)

    def image(self, time: datetime) -> object:
        price = self.sometimes(self.price(), *MISTYPED_VALUES)
        row = image(
            time, price, self.sometimes(self.volume(), 2.5, "2 lots", chance=0.05)
        )
        edge_case_rows = (
            {**row, "datetime_created": time.isoformat()},
            {**row, "Price": 1, 'a "quoted" name': " x", "fee": {"bps": 2}},
            {"datetime_created": row["datetime_created"]},
        )
        return self.sometimes(row, None, "text", {}, *edge_case_rows, chance=0.1)

    def event(self) -> dict:
        hot_keys = (
            BOUNDARY_TIMESTAMPS[2],
            BOUNDARY_TIMESTAMPS[2],
            datetime(1969, 7, 20),
        )
        time = self.sometimes(self.time(), *hot_keys, chance=0.3)
        op = self.sometimes(self.pick("ccuudr"), "C", "m", None, chance=0.05)
        commit_ms = duration_micros(
            datetime(2024, 11, 4, 5) - EPOCH
        ) // 1000 + self.pick([-1, 0, 1, 60_000])
        event = make_envelope(
            op,
            after=(
                self.sometimes(None, self.image(time))
                if op == "d"
                else self.image(time)
            ),
            before=self.image(time) if op in ("u", "d") else None,
            lsn=self.lsn(),
            server=self.sometimes(self.server(), None, chance=0.03),
            ts_ms=self.sometimes(commit_ms, None, "soon", chance=0.1),
            txId=self.sometimes(self.random.randint(1, 30), None),
        )
        order = self.sometimes(self.random.randint(1, 9), None, 0, -1)
        event["transaction"] = self.sometimes(
            {"id": "1:2", "data_collection_order": order}, None
        )
        event["ts_ms"] = self.sometimes(
            commit_ms + self.random.randint(-50, 5000), None
        )
        return event

    def moves(self) -> list[dict]:
        """Generate 21 key changes for one row across a few keys, and a chain-breaking delete."""
        times = [datetime(2024, 11, 5, 12, step % 5) for step in range(22)]
        events = [make_envelope("d", before=image(times[18]), lsn=18 * BLOCK // 3 - 1)]
        for step, (old_key, new_key) in enumerate(zip(times, times[1:])):
            events.append(
                make_envelope("d", before=image(old_key), lsn=step * BLOCK // 3)
            )
            events.append(
                make_envelope("c", after=image(new_key), lsn=step * BLOCK // 3)
            )
        return events

    def feed(self, count: int, wrapped: bool) -> list[tuple]:
        def encode(body: dict) -> bytes:
            is_wrapped = self.sometimes(wrapped, not wrapped, chance=0.03)
            indent = self.sometimes(None, 2)
            return json.dumps(
                {"payload": body} if is_wrapped else body, indent=indent
            ).encode()

        values = [encode(self.event()) for _ in range(count)]
        values = [
            self.sometimes(value, None, value[:-1], value + b"}", *MALFORMED_MESSAGES)
            for value in values
        ]
        values = self.with_repeats(
            values + [encode(event) for event in self.moves() * 2]
        )
        rows, offsets = [], {}
        for value in values:
            partition = (f"{self.pick(SERVERS[:3])}.bank.holding", self.pick([0, 1]))
            offsets[partition] = offsets.get(partition, BLOCK - 9) + self.sometimes(
                1, 2, 5, BLOCK
            )
            key = encode({"datetime_created": duration_micros(self.time() - EPOCH)})
            key = self.sometimes(key, None, b"plain text", chance=0.05)
            rows.append((*partition, offsets[partition], self.time(), key, value))
        return self.with_repeats(rows)

    def quotes(self) -> list[tuple]:
        prices = [
            "99.49",
            "99.50",
            "-2.50",
            "2147483647.49",
            "2147483647.50",
            "-2147483648.50",
        ]
        return [
            (
                quote_id,
                self.server(),
                self.sometimes(Decimal(self.pick(prices)), None),
                self.sometimes(self.volume(), INT_MAX + 1, INT_MIN),
                self.sometimes(self.time(), None, datetime(2024, 11, 5), chance=0.3),
            )
            for quote_id in self.random.sample(range(10_000), 300)
        ]

    def commits(self, feed: list[tuple]) -> list[tuple]:
        groups = ["tick-store", "Tick-Store", "audit"]
        rows = [
            (self.pick(groups), *record[:3], self.pick(BOUNDARY_TIMESTAMPS[:2]))
            for record in self.random.sample(feed, 30)
        ]
        out_of_range_commit = ("audit", *feed[0][:2], 2**40, BOUNDARY_TIMESTAMPS[2])
        return [
            *rows,
            out_of_range_commit,
            ("idle", "gone.bank.holding", 0, 5, BOUNDARY_TIMESTAMPS[0]),
        ]


def generate_tick_series(seed: int, one_per_instant: bool = False) -> list[Tick]:
    """Generate a short rising, falling or flat series with many ties for server ``s<seed>``."""
    generator = _EdgeCaseGenerator(seed)
    times = sorted(
        time_at(
            generator.pick([0, 0, 1, 2, 59, 60, 61, 1440]),
            generator.pick([0, 0, 1, 59]),
            generator.pick([0, 1]),
        )
        for _ in range(generator.pick([1, 2, 6, 30, 30, 60]))
    )
    base_price = generator.pick([-4, 0, 100])
    drift = generator.pick([-1, 0, 0, 1, 7])
    ticks = [
        make_tick(
            time,
            generator.sometimes(
                base_price + drift * step + generator.random.randint(-3, 3),
                None,
                chance=0.08,
            ),
            generator.sometimes(generator.random.randint(1, 3), None),
            server=f"s{seed}",
        )
        for step, time in enumerate(sorted(set(times)) if one_per_instant else times)
    ]
    return ticks if one_per_instant else generator.with_repeats(ticks)


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    ticks = generator.ticks()
    feed = generator.feed(700, wrapped=True)
    holding = {
        (row[0], row[3]): row[:4] for row in ticks[:500] + generator.ticks()[:100]
    }
    special_values = [None, float("nan"), float("inf"), float("-inf"), -0.25]
    return {
        "change_feed": feed,
        "bare_feed": generator.feed(300, wrapped=False),
        "raw_ticks": ticks,
        "holding": list(holding.values()),
        "pending_quotes": generator.quotes(),
        "consumer_offsets": generator.commits(feed),
        "connectors": [
            (name, f"{name}.bank.holding", "db", zone)
            for name, zone in SERVER_TIME_ZONES.items()
        ],
        "events": [
            (
                generator.random.randint(1, 5),
                generator.sometimes(generator.time(), None, chance=0.05),
                generator.pick(["view", "View", None]),
                generator.sometimes(generator.random.uniform(0, 10), *special_values),
            )
            for _ in range(200)
        ],
    }


def generate_high_cardinality_tables() -> dict[str, list[tuple]]:
    """Generate high-cardinality prices in one hour, and capture lags and row keys in one topic."""
    rng = random.Random(1)
    amounts = [int(rng.lognormvariate(8, 2)) - 100 for _ in range(30_000)]
    events = [{**make_envelope(ts_ms=0), "ts_ms": lag} for lag in amounts]
    feed = [
        make_kafka_record(
            offset,
            wrap(event),
            time_at(offset / 100),
            key=b"%d" % rng.randrange(20_000),
        )
        for offset, event in enumerate(events)
    ]
    return {
        "raw_ticks": [make_tick(time_at(), price) for price in amounts],
        "change_feed": feed,
    }


def generate_skewed_tables(lsn_step: int = 10_000) -> dict[str, list[tuple]]:
    """Generate skewed data for a single server and partition.

    Rows form three equal groups: exact duplicates, updates to one row, and ticks within one hour.
    All changes belong to one transaction, and each group has a single arrival timestamp.
    """
    rng, steps = random.Random(1), range(HOT_ROWS)
    duplicates = [make_tick(time_at(-120), 900)] * HOT_ROWS
    updates = [
        make_tick(time_at(-60), rng.randint(800, 1000), 2 + lsn_step * step)
        for step in steps
    ]
    rising_ticks = [
        make_tick(time_at(60 * step / HOT_ROWS), step // 50 + rng.randint(990, 1010))
        for step in steps
    ]

    def make_update_record(offset: int, row: Tick) -> tuple:
        event = make_envelope(
            "u", image(row.time, row.price), image(row.time), row.lsn, txId=1
        )
        event["transaction"] = {"data_collection_order": offset}
        return make_kafka_record(
            offset, wrap(event), arrived=time_at(60 + offset // HOT_ROWS)
        )

    feed = [
        make_update_record(*offset_and_tick)
        for offset_and_tick in enumerate(rising_ticks + updates, HOT_ROWS)
    ]
    return {
        "raw_ticks": duplicates + updates + rising_ticks,
        "holding": [row[:4] for row in rising_ticks],
        "change_feed": [make_update_record(0, duplicates[0])] * HOT_ROWS + feed,
        "consumer_offsets": [("audit", "alpha", 0, HOT_ROWS + 100, time_at())],
    }
