"""Streaming sessionization into trips and shock latch episodes, which late-arriving rows can merge or split."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.numbers import floor_to_multiple
from frostline.functions.times import DAY, utc_date
from frostline.models import deployed
from frostline.operators.joins import lookup_join
from frostline.operators.runs import sessionize_intervals, find_runs
from frostline.operators.sequences import HotKeys, ChunkedSequences
from frostline.session import resolve_output_dir
from frostline.sources.inputs import stream_table
from frostline.sources.readings import get_timestamped_readings
from frostline.sources.tables import Table, UpsertTable
from frostline.streaming.runner import TriggerConfig, Stream

# An inactivity gap longer than this ends a trip.
TRIP_GAP_SECONDS = 600

# Trips are partitioned by start date. Trips longer than a day go to this sentinel partition instead.
LONG_TRIP_PARTITION_DATE = datetime.date(1969, 12, 31)

# Latch events and episodes are partitioned by run ID range, assigned round-robin to a fixed number of partitions.
RUNS_PER_RANGE = 4096
NUM_RUN_PARTITIONS = 1024

TRIPS_SCHEMA = (
    "device_id string, start_ts bigint, end_ts bigint, reading_count bigint, max_temp double, total_shocks bigint, "
    "status string, financial_loss double, day date"
)
EPISODES_SCHEMA = (
    "run_id bigint, start_ms bigint, device_id string, last_shock_ms bigint, cleared_ms bigint, shock_ticks bigint, "
    "run_range int"
)


def merge_trips(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge existing trips with new ones, which may be single readings.

    Readings in the same ``TRIP_GAP_SECONDS`` time bucket always belong to one trip, so they are pre-aggregated. That
    leaves at most 144 intervals to sort per truck per day, regardless of the number of readings.
    """
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("reading_count").alias("reading_count"),
        F.max("max_temp").alias("max_temp"),
        F.sum("total_shocks").alias("total_shocks"),
    ]
    buckets_df = (
        new_df.groupBy(
            "device_id", floor_to_multiple("start_ts", TRIP_GAP_SECONDS).alias("slot")
        )
        .agg(*agg_exprs)
        .drop("slot")
    )
    sessions_df = sessionize_intervals(
        buckets_df.union(existing_df.select(*buckets_df.columns)),
        "device_id",
        "start_ts",
        "end_ts",
        TRIP_GAP_SECONDS,
    )
    is_spoiled = cargo.is_spoiled()
    trips_df = sessions_df.groupBy("device_id", "chain").agg(*agg_exprs).drop("chain")
    return trips_df.withColumns(
        {
            "status": cargo.status(is_spoiled),
            "financial_loss": cargo.financial_loss(is_spoiled),
        }
    )


@job
def stream_trip_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each truck's readings into ``trips`` with a cargo status, so a breach affects only its own trip."""
    output_path = resolve_output_dir(spark, output_dir)
    table = UpsertTable(
        spark,
        f"{output_path}/trips",
        TRIPS_SCHEMA,
        keys=["device_id", "start_ts", "day"],
        partition_by=["day"],
    )
    readings_df = get_timestamped_readings(
        stream_table(spark, data_dir, "telemetry", pace.max_files_per_batch)
    ).select(
        "device_id",
        F.col("timestamp").alias("start_ts"),
        F.col("timestamp").alias("end_ts"),
        F.lit(1).alias("reading_count"),
        F.col("temp_c").alias("max_temp"),
        worker_flag(SHOCK).cast("int").alias("total_shocks"),
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        earliest_df = batch_df.groupBy("device_id").agg(
            F.min("start_ts").alias("earliest")
        )
        candidates_df = table.read_matching(
            _get_candidate_trip_dates(batch_df), ["day", "device_id"], before=batch_id
        )
        affected_df = lookup_join(candidates_df, earliest_df, ["device_id"]).filter(
            F.col("earliest") - F.col("end_ts") <= TRIP_GAP_SECONDS
        )
        partition_date = F.when(
            F.col("end_ts") - F.col("start_ts") <= DAY, utc_date("start_ts")
        ).otherwise(F.lit(LONG_TRIP_PARTITION_DATE))
        table.revise(
            batch_id,
            affected_df,
            merge_trips(batch_df, affected_df).withColumn("day", partition_date),
        )

    Stream(readings_df, process_batch, [table]).run(pace)
    return table.read().drop("day")


def _get_candidate_trip_dates(readings_df: DataFrame) -> DataFrame:
    """Return, for each truck, the date partitions that may contain a trip its readings would merge into."""
    ts = F.col("start_ts")
    first_date = utc_date(ts - TRIP_GAP_SECONDS - DAY).alias("first")
    last_date = utc_date(ts + TRIP_GAP_SECONDS).alias("last")
    dates = F.array(
        "first", F.date_add("first", 1), "last", F.lit(LONG_TRIP_PARTITION_DATE)
    )
    return (
        readings_df.select("device_id", first_date, last_date)
        .distinct()
        .select("device_id", F.explode(dates).alias("day"))
    )


def _with_run_range(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "run_range",
        F.pmod(F.floor(F.col("run_id") / RUNS_PER_RANGE), NUM_RUN_PARTITIONS).cast(
            "int"
        ),
    )


def latch_events(ticks_df: DataFrame) -> DataFrame:
    """Filter to the few ticks that can change the latch state: shocks and ticks eligible to clear it."""
    scored_df = ticks_df.select(
        "run_id", "uptime_ms", "device_id", deployed.is_shock().alias("is_shock")
    )
    return scored_df.filter(F.col("is_shock") | deployed.may_clear_latch())


def latch_episodes(events_df: DataFrame) -> DataFrame:
    """Group latch events into episodes, each made up of consecutive shocks and the clearing tick that follows."""
    sequences = ChunkedSequences.cut_hot_keys(
        events_df.distinct(), HotKeys.find(events_df, "run_id"), ["uptime_ms"]
    )
    return (
        find_runs(sequences, F.col("is_shock"))
        .groupBy("run_id", "spell")
        .agg(
            F.expr("min(uptime_ms) AS start_ms"),
            F.expr("min_by(device_id, uptime_ms) AS device_id"),
            F.expr("max(uptime_ms) FILTER (WHERE is_shock) AS last_shock_ms"),
            F.expr("max(uptime_ms) FILTER (WHERE NOT is_shock) AS cleared_ms"),
            F.expr("count_if(is_shock) AS shock_ticks"),
        )
        .drop("spell")
    )


class ShockLatch:
    """Incrementally maintains the shock latch episodes of each run.

    Latch events are retained because a late-arriving clearing tick can split an episode. Each run in a batch is
    recomputed from its earliest tick in that batch, or from the start of the episode open at that time. Episodes
    cleared earlier are left unchanged.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        events_schema = "run_id bigint, uptime_ms bigint, device_id string, is_shock boolean, run_range int"
        self.events = Table(
            spark,
            f"{output_dir}/latch_events",
            events_schema,
            partition_by=["run_range"],
        )
        keys = ["run_id", "start_ms", "run_range"]
        self.episodes = UpsertTable(
            spark,
            f"{output_dir}/latch_episodes",
            EPISODES_SCHEMA,
            keys=keys,
            partition_by=keys[2:],
        )

    def update(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process a micro-batch of latch events, scanning only the partitions that contain its runs."""
        self.events.append(batch_id, _with_run_range(batch_df.distinct()))
        new_events_df = self.events.read_batch(batch_id)
        join_keys = ["run_range", "run_id"]
        runs_df = new_events_df.groupBy(*join_keys).agg(
            F.min("uptime_ms").alias("from_ms")
        )

        episodes_df = lookup_join(
            self.episodes.read_matching(runs_df, join_keys, before=batch_id),
            runs_df,
            join_keys,
        )
        affected_df = episodes_df.filter("cleared_ms IS NULL OR cleared_ms >= from_ms")
        candidate_starts_df = runs_df.union(affected_df.select(*join_keys, "start_ms"))
        starts_df = candidate_starts_df.groupBy("run_id").agg(
            F.min("from_ms").alias("from_ms")
        )
        history_df = lookup_join(
            self.events.read_matching(runs_df, join_keys, before=batch_id),
            starts_df,
            ["run_id"],
        )
        events_df = new_events_df.unionByName(
            history_df.filter("uptime_ms >= from_ms").drop("from_ms")
        )
        self.episodes.revise(
            batch_id, affected_df, _with_run_range(latch_episodes(events_df))
        )


@job
def stream_shock_latch_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each truck's shock latch from the tick stream, recording its set and clear times in ``latch_episodes``."""
    output_path = resolve_output_dir(spark, output_dir)
    latch = ShockLatch(spark, output_path)
    events_df = latch_events(
        stream_table(spark, data_dir, "sensor_ticks", pace.max_files_per_batch)
    )
    Stream(events_df, latch.update, [latch.events, latch.episodes]).run(pace)
    return latch.episodes.read().drop("run_range")
