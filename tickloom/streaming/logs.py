"""Record-level streaming jobs: change logs, quarantine and feed health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.envelopes import decode_change_log, decode_row_images
from tickloom.operators.monitoring import hourly_record_counts
from tickloom.operators.validation import with_rejection_reason
from tickloom.sources.tables import RECORD_KEY
from tickloom.streaming.jobs import AppendJob, UpdateJob


class ChangeLog(AppendJob):
    """Flatten every record into a row with one column per envelope field."""

    def rows(self) -> DataFrame:
        return decode_change_log(self.records(), self.feed.wrapped)


class RowImages(AppendJob):
    """Log the before- and after-image of every record."""

    def rows(self) -> DataFrame:
        return decode_row_images(self.records(), self.feed.wrapped)


class Quarantine(AppendJob):
    """Route raw records, unmodified, to a clean table or a quarantine table with rejection reasons.

    The tables are the verdict=clean and verdict=quarantine partitions of a single sink, so each
    batch is read once and committed to both atomically.
    """

    partition_columns = ("verdict",)

    def rows(self) -> DataFrame:
        validated = with_rejection_reason(self.records(), self.feed.wrapped)
        verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
        return validated.withColumn("verdict", verdict)

    def clean(self) -> DataFrame:
        """Return the raw records that passed validation."""
        return super().result().filter("verdict = 'clean'").drop("verdict", "reason")

    def quarantined(self) -> DataFrame:
        """Return the raw records that failed validation, each with its rejection reason."""
        return super().result().filter("verdict = 'quarantine'").drop("verdict")

    def result(self) -> DataFrame:
        payload_size = F.length("msg_value").alias("value_bytes")
        return self.quarantined().select(*RECORD_KEY, "reason", payload_size).distinct()


class FeedHealth(UpdateJob):
    """Count records per topic and arrival hour, by operation or error type."""

    key = ("topic", "hour_start")

    def rows(self) -> DataFrame:
        return hourly_record_counts(self.records(), self.feed.wrapped)
