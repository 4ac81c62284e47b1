"""Tests for Kafka and file feeds and the snapshots used to bootstrap jobs."""

from __future__ import annotations

import json
import shutil
from datetime import UTC
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    START,
    LandingZone,
    assert_rows,
    make_kafka_record,
    run_sql,
    get_query_sql,
)
from tickloom.operators.envelopes import decode_any_format, decode_changes
from tickloom.operators.snapshots import SNAPSHOT_LSN
from tickloom.plans.feeds import snapshot_feed
from tickloom.sources.feeds import FileFeed, KafkaFeed
from tickloom.sources.tables import RECORD_KEY, RECORD_SCHEMA, table_path
from tickloom.streaming.followers import TailConsumer
from tickloom.streaming.replicas import HoldingReplica

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def test_kafka_feed_reads_records_from_configured_starting_offsets(spark):
    # The broker address is a placeholder; Spark's Kafka source is mocked.
    feed = KafkaFeed(
        "broker:9092", ["a", "b"], starting="latest", options={"groupIdPrefix": "x"}
    )
    message = (b"key", b"value", "a", 3, 7, START.replace(tzinfo=UTC), 0)
    reader = Mock()
    options_mock = reader.format.return_value.options
    options_mock.return_value.load.return_value = spark.createDataFrame(
        [message], KAFKA_SCHEMA
    )
    session = Mock(
        read=reader, readStream=reader, sparkContext=Mock(defaultParallelism=64)
    )
    options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "groupIdPrefix": "x",
    }

    for read, starting_offsets in [(feed.stream, "latest"), (feed.read, "earliest")]:
        actual = read(session)
        reader.format.assert_called_with("kafka")
        options_mock.assert_called_with(
            **options, startingOffsets=starting_offsets, minPartitions="64"
        )
        assert actual.schema == StructType.fromDDL(RECORD_SCHEMA)
        assert_rows(actual, [("a", 3, 7, START, b"key", b"value")])


def mock_kafka_session(spark) -> tuple[Mock, Mock]:
    """Return a mock session with a three-partition topic "a", and its reader's options mock."""
    session = Mock(sparkContext=Mock(defaultParallelism=1))
    options_mock = session.readStream.format.return_value.options
    options_mock.return_value.load.return_value = spark.createDataFrame(
        [], KAFKA_SCHEMA
    )
    admin = getattr(
        session._jvm, "org.apache.kafka.clients.admin.AdminClient"
    ).create.return_value
    topic_descriptions = {"a": Mock(partitions=lambda: [0, 1, 2])}
    admin.describeTopics.return_value.allTopicNames.return_value.get.return_value = (
        topic_descriptions
    )
    return session, options_mock


def test_kafka_feed_sets_starting_offset_for_every_partition(spark):
    session, options_mock = mock_kafka_session(spark)
    KafkaFeed("broker:9092", ["a"]).stream(session, {("a", 1): 70, ("gone", 0): 5})
    assert json.loads(options_mock.call_args.kwargs["startingOffsets"]) == {
        "a": {"0": -2, "1": 70, "2": -2}
    }


def test_tail_consumer_passes_starting_timestamp_to_kafka(spark, tmp_path):
    session, options_mock = mock_kafka_session(spark)
    job_dirs = str(tmp_path / "target"), str(tmp_path / "progress")
    job = TailConsumer(
        spark, KafkaFeed("broker:9092", ["a"]), *job_dirs, started_at=START
    )
    assert_rows(job.starting_positions(), [])
    job.feed.stream(session)
    assert options_mock.call_args.kwargs["startingTimestamp"] == "1730714400000"


def test_starting_offsets_are_pushed_down_to_file_scan(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.land(
        [make_kafka_record(offset, None, topic="it's") for offset in range(100)]
    )
    landing.land(
        [
            make_kafka_record(100, None, topic="it's"),
            make_kafka_record(0, None, topic="unlisted"),
        ]
    )
    writer = landing.feed.stream(spark, {("it's", 0): 100}).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 2


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_snapshot_decodes_to_source_table(spark, exports, export):
    snapshot_df = snapshot_feed(spark, exports[export])
    expected_sql = (
        "SELECT server_name || '.bank.holding' AS topic, *, 'r' AS op FROM holding"
    )
    source_rows = run_sql(expected_sql, exports[export])
    assert_rows(
        decode_changes(snapshot_df).select(source_rows.column_names), source_rows
    )
    assert_rows(
        decode_any_format(snapshot_df).filter(
            "key_time IS DISTINCT FROM datetime_created"
        ),
        [],
    )
    assert (
        snapshot_df.select(*RECORD_KEY).dropna().distinct().count()
        == source_rows.num_rows
    )


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_replica_bootstraps_from_snapshot_and_change_feed(
    spark, tmp_path, exports, export
):
    snapshot_feed(spark, exports[export], str(tmp_path))
    shutil.copy(table_path(exports[export], "change_feed"), tmp_path / "landed")
    job_dirs = str(tmp_path / "replica"), str(tmp_path / "progress")
    replica = HoldingReplica(spark, FileFeed(str(tmp_path / "landed")), *job_dirs).run(
        drain=True
    )
    expected = run_sql(get_query_sql("merge_changes_into_holding"), exports[export])
    actual = (
        replica.result().filter("NOT is_deleted").replace(SNAPSHOT_LSN, None, "lsn")
    )
    assert_rows(actual.select(expected.column_names), expected)
