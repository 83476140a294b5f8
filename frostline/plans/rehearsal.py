"""Replay recorded sensor ticks end to end through the firmware, bridge and worker, and count dropped alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.numbers import count_where, finite_or_null
from frostline.functions.times import epoch_to_timestamp
from frostline.models import deployed
from frostline.plans.edge import TICK_KEY, published_messages
from frostline.session import materialize, resolve_output_dir
from frostline.sources.inputs import read_table
from frostline.sources.schemas import INPUTS
from frostline.sources.tables import LogTable
from frostline.streaming.worker import messages_to_status_stream


def to_broker_messages(published: DataFrame) -> DataFrame:
    """Convert firmware messages to the broker schema, with a deterministic message ID for each tick."""
    return published.select(
        F.xxhash64("run_id", "uptime_ms").alias("message_id"),
        "topic",
        F.col("payload").cast("binary"),
        F.coalesce(epoch_to_timestamp(), F.timestamp_seconds(F.lit(0))).alias(
            "received_at"
        ),
    )


def count_unsent_alerts(ticks: DataFrame, published: DataFrame) -> DataFrame:
    """Count each truck's shocks and temperature breaches in ticks that the firmware did not publish."""
    flagged_ticks = ticks.select(
        *TICK_KEY,
        deployed.is_shock().alias("shock"),
        cargo.is_breach(finite_or_null("temp_c")).alias("breach"),
    )
    unsent_alerts = (
        flagged_ticks.filter("shock OR breach")
        .distinct()
        .join(published.select(*TICK_KEY), list(TICK_KEY), "left_anti")
    )
    return (
        unsent_alerts.unionByName(ticks.select("device_id"), allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            count_where("shock").alias("unsent_shocks"),
            count_where("breach").alias("unsent_breaches"),
        )
    )


def _publish_unsent_messages(messages: DataFrame, broker: LogTable) -> None:
    sent = broker.read()
    if (
        broker.next_batch_id()
        and not sent.join(messages, sent.columns, "left_anti").isEmpty()
    ):
        raise ValueError(
            f"late ticks have changed which messages are published; {broker.folder.path} can't unsend any"
        )
    unsent = messages.join(sent, sent.columns, "left_anti")
    if not unsent.isEmpty():
        broker.add(unsent)


@job
def ticks_to_cargo_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay ticks through the firmware, bridge and worker, and return cargo status with unsent alert counts.

    Reruns publish only new messages. Late-arriving ticks that fall between already published messages can change which
    ticks the firmware publishes. In that case the job fails and must be rerun with a new output directory.
    """
    output_path = resolve_output_dir(spark, output_dir)
    ticks = read_table(spark, data_dir, "sensor_ticks")
    published = materialize(published_messages(ticks))
    _publish_unsent_messages(
        to_broker_messages(published),
        LogTable(spark, f"{output_path}/broker_messages", INPUTS["broker_messages"]),
    )
    status = messages_to_status_stream(spark, output_path, output_path)
    return (
        count_unsent_alerts(ticks, published)
        .join(status, "device_id", "left")
        .select(
            "device_id",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("reading_count", "total_shocks")
            ),
            "max_temp",
            "status",
            "unsent_shocks",
            "unsent_breaches",
        )
    )
