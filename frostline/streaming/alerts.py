"""Streaming alerts: each truck's recent alerts and first breach, and the fleet's spoilage rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, dashboard_flag, is_alert, worker_flag
from frostline.functions.numbers import finite_or_null, finite_columns
from frostline.operators.sequences import running_sum
from frostline.plans.dashboard import ALERT_LOG_LENGTH
from frostline.plans.lag import build_batch_sequence
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.inputs import stream_table
from frostline.sources.tables import RollupTable, Table, UpsertTable
from frostline.streaming.runner import TriggerConfig, Stream

# Alert when the percentage of trucks with spoiled cargo rises above this value.
RATE_THRESHOLD = 25.0

DEVICE_ALERTS_SCHEMA = (
    "device_id string, alert_no int, reading_id bigint, timestamp bigint, temp_c double, kind string, "
    "device_alerts bigint"
)
RATES_SCHEMA = (
    "processed_at string, device_count bigint, spoiled_count bigint, spoilage_rate_pct double, above boolean, "
    "alert boolean, newly_seen bigint, newly_spoiled bigint"
)
FIRST_SEEN_SCHEMA = "device_id string, seen_at string, spoiled_at string"
TIME_RANGE_SCHEMA = "low string, high string"


def merge_latest_alerts(
    alerts_df: DataFrame, existing_df: DataFrame, length: int
) -> DataFrame:
    """Merge new and existing alerts, returning each truck's latest ``length`` alerts and its total alert count.

    The rank filter also runs map-side, so at most ``length`` alerts per truck are shuffled from each partition.
    """
    previous_count = F.expr("IF(alert_no = 1, device_alerts, 0)")
    weighted_df = existing_df.withColumn("weight", previous_count).drop(
        "alert_no", "device_alerts"
    )
    combined_df = alerts_df.withColumn("weight", F.lit(1)).unionByName(weighted_df)
    window = Window.partitionBy("device_id").orderBy(
        F.desc_nulls_last("timestamp"), "reading_id"
    )
    latest_df = combined_df.withColumn("alert_no", F.row_number().over(window)).filter(
        F.col("alert_no") <= length
    )
    return latest_df.join(
        combined_df.groupBy("device_id").agg(F.sum("weight").alias("device_alerts")),
        "device_id",
    )


@job
def stream_alert_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = ALERT_LOG_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each truck's most recent alerts (ten by default) and total alert count in ``device_alerts``."""
    output_path = resolve_output_dir(spark, output_dir)
    table = UpsertTable(
        spark,
        f"{output_path}/device_alerts",
        DEVICE_ALERTS_SCHEMA,
        keys=["device_id", "alert_no"],
    )
    alert_kind = F.when(dashboard_flag(SHOCK), "SHOCK").otherwise("SPOIL").alias("kind")
    alerts_df = (
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
        .filter(F.isnotnull("device_id") & is_alert())
        .select(
            "device_id",
            "reading_id",
            "timestamp",
            *finite_columns("temp_c"),
            alert_kind,
        )
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id,
            merge_latest_alerts(
                batch_df,
                table.read_matching(batch_df, ["device_id"], before=batch_id),
                length,
            ),
        )

    Stream(alerts_df, process_batch, [table]).run(pace)
    return table.read()


def _is_spoilage_reading() -> Column:
    """Return whether a reading spoils the cargo on its own, through a temperature breach or a shock."""
    return cargo.is_breach(finite_or_null("temp_c")) | worker_flag(SHOCK)


def first_breaches(archive_df: DataFrame) -> DataFrame:
    """Return each truck's earliest spoilage reading and count of such readings.

    Readings with a null or non-positive timestamp sort last.
    """
    valid_timestamp = F.when(F.col("timestamp") > 0, F.col("timestamp"))
    breach_struct = F.struct(
        valid_timestamp.isNull().alias("untimed"),
        valid_timestamp.alias("time"),
        "reading_id",
        "timestamp",
        *finite_columns("temp_c"),
        cargo.spoilage_causes(
            cargo.is_breach(finite_or_null("temp_c")), worker_flag(SHOCK)
        ).alias("cause"),
    )
    return (
        archive_df.filter(F.isnotnull("device_id") & _is_spoilage_reading())
        .groupBy("device_id")
        .agg(F.min(breach_struct).alias("first"), F.count("*").alias("trigger_count"))
        .select("device_id", "first.*", "trigger_count")
        .drop("untimed", "time")
    )


@job
def stream_first_breach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each truck's earliest spoilage reading into ``first_breaches`` and append a notice to ``breach_notices``.

    Each truck gets exactly one notice, in the batch where its spoilage is first detected, even if a late-arriving
    earlier breach replaces the stored one.
    """
    output_path = resolve_output_dir(spark, output_dir)
    breaches_df = first_breaches(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    )
    breaches = UpsertTable(
        spark, f"{output_path}/first_breaches", breaches_df.schema, keys=["device_id"]
    )
    notices = Table(
        spark,
        f"{output_path}/breach_notices",
        f"{breaches_df.schema.toDDL()}, batch_id bigint",
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        breaches.upsert(batch_id, batch_df)
        new_breaches_df = breaches.read_batch(batch_id).join(
            notices.read(before=batch_id), "device_id", "left_anti"
        )
        notices.append(
            batch_id,
            new_breaches_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        )

    Stream(
        breaches_df, process_batch, [breaches, notices], mode="update", stateful=True
    ).run(pace)
    return breaches.read()


class SpoilageRateTracker:
    """Tracks the percentage of spoiled trucks after each archive batch and alerts when it rises above a threshold.

    A truck affects the counts only when it is first seen and when it first spoils. Only those two timestamps are
    stored per truck, and the history is a running sum of the count deltas. A micro-batch recomputes the history only
    from its earliest ``processed_at`` onward.

    A micro-batch may end partway through an archive batch whose remaining rows could invalidate an alert. Alerts are
    therefore emitted only once a later ``processed_at`` arrives or the run ends. The alert table is append-only.
    """

    def __init__(self, spark: SparkSession, output_dir: str, threshold: float):
        self.spark, self.threshold = spark, threshold
        self.devices = UpsertTable(
            spark,
            f"{output_dir}/spoilage_rate_devices",
            FIRST_SEEN_SCHEMA,
            keys=["device_id"],
        )
        self.history = UpsertTable(
            spark, f"{output_dir}/spoilage_rates", RATES_SCHEMA, keys=["processed_at"]
        )
        self.stamps = RollupTable(
            spark,
            f"{output_dir}/spoilage_rate_stamps",
            TIME_RANGE_SCHEMA,
            [],
            {"low": F.min, "high": F.max},
        )
        self.alerts = Table(
            spark,
            f"{output_dir}/spoilage_rate_alerts",
            "processed_at string, threshold double",
        )

    def update(self, batch_id: int, readings_df: DataFrame) -> None:
        """Process a micro-batch of readings with ``device_id``, ``seen_at`` and ``spoiled_at`` (null if unspoiled)."""
        existing_devices_df = self.devices.read_matching(
            readings_df, ["device_id"], before=batch_id
        )
        min_timestamps = [F.min(name).alias(name) for name in ("seen_at", "spoiled_at")]
        device_times_df = readings_df.dropna(subset="device_id").union(
            existing_devices_df
        )
        run_concurrently(
            self.spark,
            lambda: self.devices.upsert(
                batch_id, device_times_df.groupBy("device_id").agg(*min_timestamps)
            ),
            lambda: self.stamps.roll_in(
                batch_id, readings_df.selectExpr("seen_at AS low", "seen_at AS high")
            ),
        )
        # Always recompute the latest existing row too, because the running counts continue from it.
        bounds_df = (
            self.stamps.read_batch(batch_id)
            .select("low")
            .union(self.stamps.read(before=batch_id).select("high"))
        )
        is_affected = F.col("processed_at") >= bounds_df.select(F.min("low")).first()[0]

        history_df = self.history.read(before=batch_id).filter(is_affected)
        deltas_df = (
            history_df.select("processed_at", "newly_seen", "newly_spoiled")
            .union(readings_df.selectExpr("seen_at", "0", "0"))
            .union(_compute_count_deltas(self.devices.read_batch(batch_id), 1))
            .union(_compute_count_deltas(existing_devices_df, -1))
            .filter(is_affected)
            .groupBy("processed_at")
            .agg(
                F.sum("newly_seen").alias("newly_seen"),
                F.sum("newly_spoiled").alias("newly_spoiled"),
            )
        )
        baseline = history_df.selectExpr(
            "min(device_count - newly_seen)", "min(spoiled_count - newly_spoiled)"
        ).first()
        self.history.revise(
            batch_id,
            history_df,
            self._rates(deltas_df, *(count or 0 for count in baseline)),
        )
        self._raise(is_affected & (F.col("processed_at") < self._latest_stamp()))

    def finish(self) -> None:
        """Emit any pending alert for the latest archive batch, now that the batch is complete."""
        self._raise(F.col("processed_at") == self._latest_stamp())

    def _latest_stamp(self) -> Column:
        return self.stamps.read().select(F.max("high")).scalar()

    def _raise(self, is_complete: Column) -> None:
        crossings_df = self.history.read().filter(is_complete & F.col("alert"))
        new_alerts_df = crossings_df.join(
            self.alerts.read(), "processed_at", "left_anti"
        )
        if not new_alerts_df.isEmpty():
            self.alerts.add(
                new_alerts_df.select(
                    "processed_at", F.lit(float(self.threshold)).alias("threshold")
                )
            )

    def _rates(
        self, deltas_df: DataFrame, initial_seen: int, initial_spoiled: int
    ) -> DataFrame:
        counts_df = build_batch_sequence(deltas_df).scan(
            seen=running_sum("newly_seen"), spoiled=running_sum("newly_spoiled")
        )
        counts_df = counts_df.withColumns(
            {
                "device_count": F.col("seen") + initial_seen,
                "spoiled_count": F.col("spoiled") + initial_spoiled,
            }
        )
        total = F.col("device_count")
        spoiled = F.col("spoiled_count")
        is_above = 100 * spoiled > self.threshold * total
        was_above = 100 * (spoiled - F.col("newly_spoiled")) > self.threshold * (
            total - F.col("newly_seen")
        )
        rate = F.zeroifnull(F.try_divide(100.0 * spoiled, total))
        return counts_df.withColumns(
            {
                "spoilage_rate_pct": rate,
                "above": is_above,
                "alert": is_above & ~was_above,
            }
        )


def _compute_count_deltas(devices_df: DataFrame, sign: int) -> DataFrame:
    """Return each truck's timestamped deltas to the seen and spoiled counts. A negative ``sign`` retracts them."""
    deltas_df = devices_df.selectExpr(
        f"stack(2, seen_at, {sign}, 0, spoiled_at, 0, {sign}) AS (at, seen, spoiled)"
    )
    return deltas_df.filter(F.isnotnull("at"))


@job
def stream_spoilage_rate_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = RATE_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the fleet's spoilage rate per batch and record each rise above the threshold in ``spoilage_rate_alerts``."""
    output_path = resolve_output_dir(spark, output_dir)
    tracker = SpoilageRateTracker(spark, output_path, threshold)
    readings_df = stream_table(
        spark, data_dir, "telemetry", pace.max_files_per_batch
    ).select(
        "device_id",
        F.col("processed_at").alias("seen_at"),
        F.when(_is_spoilage_reading(), F.col("processed_at")).alias("spoiled_at"),
    )
    Stream(
        readings_df, tracker.update, [tracker.devices, tracker.history, tracker.stamps]
    ).run(pace)
    if not pace.follow:
        tracker.finish()
    return tracker.history.read().drop("newly_seen", "newly_spoiled")
