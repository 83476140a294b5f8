"""Incremental loads from the archive into the daily cargo summary and the data lake."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.numbers import count_where, finite_or_null, finite_columns
from frostline.functions.times import utc_date
from frostline.operators.sequences import HotKeys, ChunkedSequences, row_number
from frostline.plans.reports import find_busiest_device
from frostline.session import materialize, resolve_output_dir
from frostline.sources.inputs import read_files, list_table_files
from frostline.sources.lake import NUM_DEVICE_BUCKETS, Lake
from frostline.sources.readings import get_timestamped_readings
from frostline.sources.tables import Table, UpsertTable, create_empty_df

log = logging.getLogger(__name__)

DEFAULT_NUM_LOADS = 3

DAY_KEY = ["event_date", "device_id"]
DAILY_SUMMARY_SCHEMA = (
    "device_id string, event_date date, reading_count bigint, avg_temp double, max_temp double, total_shocks bigint, "
    "status string, temp_count bigint, temp_sum double"
)

# Manifest of archive files assigned to loads, with the first load ID and each load's processed_at upper bound.
LOADED_FILES_SCHEMA = (
    "file string, version string, first_load bigint, ends array<string>"
)

# Maximum number of archive batches sampled when choosing load boundaries.
_NUM_BOUNDARY_CANDIDATES = 1024


def iter_pending_loads(
    data_dir: str, target: Table, loads: int = DEFAULT_NUM_LOADS
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(load_id, df)`` for each archive load not yet applied to ``target``, oldest first.

    Files added since the last run are split into ``loads`` ranges of ``processed_at``, so late rows are included
    regardless of their timestamp and older files are not reread. The files and ranges are recorded in a manifest next
    to the target before any load is applied, so an interrupted run resumes with the same loads. If a recorded file is
    missing or has changed, the archive was rewritten and the target is fully reloaded.
    """
    spark = target.spark
    manifest = Table(spark, f"{target.folder.path}_loads", LOADED_FILES_SCHEMA)
    file_versions, manifest_entries = (
        list_table_files(spark, data_dir, "telemetry"),
        manifest.read().collect(),
    )
    if any(
        file_versions.get(entry.file) != entry.version for entry in manifest_entries
    ):
        log.warning(
            "the archive was rewritten; loading all of it into %s again",
            target.folder.path,
        )
        for table in (target, manifest):
            table.replace(create_empty_df(spark, table.schema))
        manifest_entries = []

    next_load_id = target.next_batch_id()
    pending_files = defaultdict(list)
    for entry in manifest_entries:
        if entry.first_load + len(entry.ends) > next_load_id:
            pending_files[entry.first_load, tuple(entry.ends)].append(entry.file)
    first_load_id = max(
        (
            first_load_id + len(boundaries)
            for first_load_id, boundaries in pending_files
        ),
        default=next_load_id,
    )
    new_files = sorted(
        file_versions.keys() - {entry.file for entry in manifest_entries}
    )
    if new_files and (
        boundaries := _compute_load_boundaries(
            read_files(spark, "telemetry", new_files, first_load_id), loads
        )
    ):
        new_entries = [
            {
                "file": file,
                "version": file_versions[file],
                "first_load": first_load_id,
                "ends": boundaries,
            }
            for file in new_files
        ]
        manifest.tidy(manifest.next_batch_id())
        manifest.add(
            spark.createDataFrame(
                pa.Table.from_pylist(new_entries), manifest.schema
            ).coalesce(1)
        )
        pending_files[first_load_id, tuple(boundaries)] = new_files

    for (first_load_id, boundaries), files in sorted(pending_files.items()):
        remaining_rows = read_files(spark, "telemetry", sorted(files), first_load_id)
        for load_id, upper_bound in enumerate(boundaries, start=first_load_id):
            if load_id >= next_load_id:
                yield load_id, remaining_rows.filter(
                    F.isnull("processed_at") | (F.col("processed_at") <= upper_bound)
                )
            remaining_rows = remaining_rows.filter(F.col("processed_at") > upper_bound)


def _compute_load_boundaries(df: DataFrame, loads: int) -> list[str]:
    """Return ``processed_at`` upper bounds that split batches about evenly across loads, or ``[]`` for empty input."""
    batches = df.select("processed_at").fillna("").distinct()
    hash_buckets = batches.groupBy(
        F.pmod(F.hash("processed_at"), _NUM_BOUNDARY_CANDIDATES)
    ).agg(
        F.min_by("processed_at", F.xxhash64("processed_at")).alias("drawn"),
        F.max("processed_at").alias("latest"),
    )
    bucket_rows = hash_buckets.collect()
    if not bucket_rows:
        return []
    samples = sorted(row.drawn for row in bucket_rows)
    split_points = [samples[(len(samples) - 1) * i // loads] for i in range(1, loads)]
    return [*split_points, max(row.latest for row in bucket_rows)]


def get_daily_summary_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the summary table: one row per truck and UTC day, including the sums needed for incremental updates."""
    return UpsertTable(
        spark,
        f"{output_dir}/daily_summary",
        DAILY_SUMMARY_SCHEMA,
        keys=DAY_KEY,
        partition_by=["event_date"],
    )


def apply_load(summary: UpsertTable, load_id: int, readings: DataFrame) -> None:
    """Aggregate a load's readings and upsert them into the daily summary. Reapplying a load is a no-op."""
    if summary.holds(load_id):
        return
    new_totals = materialize(
        get_timestamped_readings(readings)
        .groupBy(utc_date("timestamp").alias("event_date"), "device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count("temp_c").alias("temp_count"),
            F.sum("temp_c").alias("temp_sum"),
            count_where(worker_flag(SHOCK)).alias("total_shocks"),
            F.max("temp_c").alias("max_temp"),
        )
    )
    existing_totals = summary.read_matching(new_totals, DAY_KEY, before=load_id).select(
        *new_totals.columns
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("reading_count", "temp_count", "temp_sum", "total_shocks")
    )
    merged_totals = (
        new_totals.union(existing_totals)
        .groupBy(*DAY_KEY)
        .agg(*sum_exprs, F.max("max_temp").alias("max_temp"))
    )
    derived_cols = {
        "avg_temp": F.try_divide("temp_sum", "temp_count"),
        "status": cargo.status(cargo.is_spoiled()),
    }
    summary.upsert(load_id, merged_totals.withColumns(derived_cols))


@job
def daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Upsert the cargo status per truck and day into ``daily_summary``. Late-arriving readings update past days."""
    summary = get_daily_summary_table(spark, resolve_output_dir(spark, output_dir))
    for load_id, readings in iter_pending_loads(data_dir, summary, loads):
        summary.tidy(load_id)
        apply_load(summary, load_id, readings)
    return summary.read().drop("temp_count", "temp_sum")


def compact_lake(lake: Lake) -> tuple[int, int]:
    """Compact the lake's small files and return the file counts before and after."""
    num_files_before = lake.file_count()
    lake.compact()
    lake.remove_own_superseded()
    num_files_after = lake.file_count()
    log.info(
        "compacted %s from %d files to %d",
        lake.folder.path,
        num_files_before,
        num_files_after,
    )
    return num_files_before, num_files_after


def build_lake_inventory(readings: DataFrame) -> DataFrame:
    """Summarize the lake's readings per device for reconciliation with the archive."""
    return readings.groupBy("device_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reading_id").alias("distinct_readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max(finite_or_null("temp_c")).alias("max_temp"),
    )


@job
def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_NUM_LOADS,
    buckets: int = NUM_DEVICE_BUCKETS,
) -> DataFrame:
    """Append new archive rows to ``archive_lake``, compact it and return a per-device inventory."""
    lake = Lake(spark, f"{resolve_output_dir(spark, output_dir)}/archive_lake", buckets)
    for load_id, readings in iter_pending_loads(data_dir, lake, loads):
        lake.append(load_id, readings)
    compact_lake(lake)
    return build_lake_inventory(lake.read())


def build_truck_history(readings: DataFrame) -> DataFrame:
    """Return a truck's temperature and shock history, numbered in timestamp order with nulls last."""
    points = readings.withColumns(
        {"untimed": F.isnull("timestamp"), "time": F.zeroifnull("timestamp")}
    )
    sequences = ChunkedSequences.cut_hot_keys(
        points, HotKeys.find(readings, "device_id"), ["untimed", "time", "reading_id"]
    )
    return sequences.scan(point_no=row_number()).select(
        "reading_id",
        "device_id",
        "point_no",
        "timestamp",
        *finite_columns("temp_c"),
        cargo.is_breach(finite_or_null("temp_c")).eqNullSafe(True).alias("breach"),
        worker_flag(SHOCK).alias("is_shock"),
        "ml_road_surface",
    )


@job
def lake_drill_through(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    device_id: str | None = None,
    buckets: int = NUM_DEVICE_BUCKETS,
) -> DataFrame:
    """Update ``archive_lake`` and return one truck's temperature and shock history, reading only that truck's files.

    Defaults to the truck with the most rows.
    """
    lake = Lake(spark, f"{resolve_output_dir(spark, output_dir)}/archive_lake", buckets)
    for load_id, readings in iter_pending_loads(data_dir, lake, loads=1):
        lake.append(load_id, readings)
    device_readings = lake.read_device(
        find_busiest_device(lake.read()) if device_id is None else device_id
    )
    return build_truck_history(device_readings.filter(F.isnotnull("device_id")))
