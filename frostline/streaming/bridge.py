"""The ingestion bridge, which decodes broker messages into the staging log and the location log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.catalog import job
from frostline.session import cached, resolve_output_dir, run_concurrently
from frostline.sources import schemas
from frostline.sources.inputs import stream_table
from frostline.sources.messages import TOPIC_FILTER, decode_readings, matches_topic
from frostline.sources.tables import LogTable, Table
from frostline.streaming.runner import TriggerConfig, Stream, await_any_termination

QUARANTINE_SCHEMA = "message_id bigint, topic string, payload binary, received_at timestamp, reason string"


class Bridge:
    """Decodes each subscribed message once and appends it to both logs, or to the quarantine table if rejected."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.staging_log = LogTable(
            spark, f"{output_dir}/staging_log", schemas.STAGING_LOG
        )
        self.location_log = LogTable(
            spark, f"{output_dir}/location_log", schemas.INPUTS["location_log"]
        )
        self.quarantine = Table(
            spark, f"{output_dir}/message_quarantine", QUARANTINE_SCHEMA
        )

    def start(
        self,
        messages_df: DataFrame,
        pace: TriggerConfig,
        topic_filter: str = TOPIC_FILTER,
        all_dialects: bool = False,
    ) -> StreamingQuery:
        """Start the query on any stream with the ``broker_messages`` schema, whether read from files or a broker."""
        tables = [self.staging_log, self.location_log, self.quarantine]
        subscribed_df = messages_df.filter(matches_topic(topic_filter))
        return Stream(subscribed_df, partial(self._write, all_dialects), tables).start(
            pace
        )

    def _write(self, all_dialects: bool, batch_id: int, messages_df: DataFrame) -> None:
        with cached(decode_readings(messages_df, all_dialects)) as decoded_df:
            valid_df = decoded_df.filter(F.isnull("rejection")).drop("rejection")
            locations_df = valid_df.selectExpr(
                "device_id", "latitude", "longitude", "ingested_at AS timestamp"
            )
            rejected_df = decoded_df.filter(F.isnotnull("rejection")).select(
                "rejection.*"
            )
            run_concurrently(
                self.spark,
                lambda: self.staging_log.append(batch_id, valid_df),
                lambda: self.location_log.append(batch_id, locations_df),
                lambda: self.quarantine.append(batch_id, rejected_df),
            )


@job
def bridge_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic_filter: str = TOPIC_FILTER,
    all_dialects: bool = False,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the bridge: decode the trucks' JSON messages and append them to the staging log and the location log.

    Missing and wrongly typed values fall back to the bridge's defaults. The firmware's ``ml_`` keys are read only when
    ``all_dialects`` is set. Returns the staging log.
    """
    bridge = Bridge(spark, resolve_output_dir(spark, output_dir))
    messages_df = stream_table(
        spark, data_dir, "broker_messages", pace.max_files_per_batch
    )
    await_any_termination(bridge.start(messages_df, pace, topic_filter, all_dialects))
    return bridge.staging_log.read()
