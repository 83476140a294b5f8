"""Restore, backfill and reconcile the archive using its backup, the master CSV log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.catalog import job
from frostline.functions.numbers import finite_columns
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.files import CSV, HadoopDirectory
from frostline.sources.inputs import read_table
from frostline.sources.lines import filter_valid_lines, parse_master_log, rejected
from frostline.sources.schemas import MASTER_LOG, TELEMETRY
from frostline.sources.tables import Table, publish_table, publish_tables

READING_KEY = ["timestamp", "device_id"]


def read_worker_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive worker's CSV log into the output schema of ``parse_master_log``.

    Each record starts with the reading ID, which becomes ``line_id``. Records were validated before archiving, so every
    well-formed record is valid, even without a timestamp. Malformed records are marked ``unreadable``.
    """
    reader = spark.read.options(
        **CSV.read_options, recursiveFileLookup=True, columnNameOfCorruptRecord="line"
    )
    return reader.csv(path, StructType([*TELEMETRY]).add("line", "string")).select(
        F.col("reading_id").alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "line",
        *MASTER_LOG.names,
        F.lit(None).cast("int").alias("field_count"),
        F.when(F.isnotnull("line") | F.isnull("reading_id"), "unreadable").alias(
            "reason"
        ),
    )


def read_master_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the master logs in ``data_dir``: ``master_log_lines``, the worker's ``master_csv``, or both."""
    worker_log_dir = HadoopDirectory(spark, f"{data_dir}/master_csv")
    parsed_lines = parse_master_log(
        read_table(spark, data_dir, "master_log_lines", missing_ok=worker_log_dir.has())
    )
    return (
        parsed_lines.unionByName(read_worker_log(spark, worker_log_dir.path))
        if worker_log_dir.has()
        else parsed_lines
    )


@job
def master_log_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a typed archive table from the master log, quarantining headers, shifted rows and malformed lines."""
    parsed_lines = read_master_logs(spark, data_dir)
    tables = {
        "restored_archive": filter_valid_lines(parsed_lines),
        "master_log_quarantine": rejected(parsed_lines),
    }
    return publish_tables(tables, output_dir)["restored_archive"]


def find_missing_readings(log_readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the first log line per device and timestamp missing from the archive. Both join sides are deduplicated."""
    keyed_readings = log_readings.dropna(subset=READING_KEY)
    first_lines = keyed_readings.groupBy(*READING_KEY).agg(
        F.min_by(F.struct("*"), "line_id").alias("line")
    )
    return first_lines.join(
        archive.select(*READING_KEY).distinct(), READING_KEY, "left_anti"
    ).select("line.*")


def _with_source(df: DataFrame, source: str, id_col: str) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
        *MASTER_LOG.names,
    )


@job
def master_log_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill ``merged_archive`` with readings that exist only in the master log.

    Each run first copies any archive rows missing from the table. The merge is append-only and idempotent.
    """
    output_path = resolve_output_dir(spark, output_dir)
    archive_rows = _with_source(
        read_table(spark, data_dir, "telemetry"), "telemetry", "reading_id"
    )
    parsed_lines = read_master_logs(spark, data_dir)
    merged_table = Table(spark, f"{output_path}/merged_archive", archive_rows.schema)
    new_archive_rows = archive_rows.join(
        merged_table.read().select("source", "source_id"),
        ["source", "source_id"],
        "left_anti",
    )
    run_concurrently(
        spark,
        lambda: merged_table.add(new_archive_rows),
        lambda: publish_table(
            rejected(parsed_lines), "master_log_quarantine", output_path
        ),
    )
    missing_readings = find_missing_readings(
        filter_valid_lines(parsed_lines), merged_table.read()
    )
    merged_table.add(_with_source(missing_readings, "master_log", "line_id"))
    return merged_table.read().select(
        "source", "source_id", "device_id", "timestamp", *finite_columns("temp_c")
    )


def reconcile(archive: DataFrame, log_readings: DataFrame) -> DataFrame:
    """Count each device's timestamps found in one or both sources, and row count and temperature mismatches.

    Aggregating the union of both sources avoids an outer join and combines duplicates before the shuffle.
    """
    tagged_sources = [
        df.select(
            *READING_KEY, *finite_columns("temp_c"), F.lit(in_table).alias("in_table")
        )
        for df, in_table in ((archive, True), (log_readings, False))
    ]
    key_stats = (
        tagged_sources[0]
        .union(tagged_sources[1])
        .dropna(subset=READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.expr("count_if(in_table) AS table_rows"),
            F.expr("count_if(NOT in_table) AS log_rows"),
            F.expr(
                "max(IF(in_table, temp_c, NULL)) <=> max(IF(in_table, NULL, temp_c)) AS same_temp"
            ),
        )
        .selectExpr("*", "table_rows > 0 AND log_rows > 0 AS shared")
    )
    return key_stats.groupBy("device_id").agg(
        F.expr("count_if(log_rows = 0) AS only_in_table"),
        F.expr("count_if(table_rows = 0) AS only_in_log"),
        F.expr("count_if(shared) AS in_both"),
        F.expr("count_if(shared AND table_rows != log_rows) AS count_mismatches"),
        F.expr("count_if(shared AND NOT same_temp) AS temp_mismatches"),
    )


@job
def master_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the archive table and the master log for each truck."""
    log_readings = filter_valid_lines(read_master_logs(spark, data_dir))
    return reconcile(read_table(spark, data_dir, "telemetry"), log_readings)
