"""Build the management report: its two per-truck tables, measures, pages and CSV export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.catalog import job
from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.motion import ACCEL_COLUMNS
from frostline.functions.numbers import (
    count_where,
    finite_columns,
    sample_variance,
    sum_or_zero,
)
from frostline.operators.device_totals import compute_device_metrics, device_totals
from frostline.operators.joins import lookup_join
from frostline.operators.sequences import ChunkedSequences, row_number
from frostline.session import materialize, resolve_output_dir, run_concurrently
from frostline.sources.files import CSV
from frostline.sources.inputs import read_table
from frostline.sources.schemas import DEVICE_STATISTICS, SPOILAGE_RESULTS
from frostline.sources.tables import Table, export, publish_tables

REPORT_TABLES = {
    "device_statistics": DEVICE_STATISTICS,
    "spoilage_results": SPOILAGE_RESULTS,
}

# The report's saved views, mapped to the status each one filters on.
ALL_TRUCKS = "All Trucks"
SAVED_VIEWS = {ALL_TRUCKS: None, "Spoiled Only": "SPOILED", "Safe Only": "SAFE"}


def matches_view(view: str) -> Column:
    """Return the predicate that filters device metrics to the given saved view."""
    if view not in SAVED_VIEWS:
        raise ValueError(f"the saved views are {', '.join(SAVED_VIEWS)}, not {view}")
    return F.col("status") == SAVED_VIEWS[view] if SAVED_VIEWS[view] else F.lit(True)


def assess_devices(archive: DataFrame) -> DataFrame:
    """Compute one row of metrics per truck with the columns of both report tables. Spark prunes unused columns."""
    return compute_device_metrics(device_totals(archive))


def build_report_tables(device_metrics: DataFrame) -> dict[str, DataFrame]:
    """Project device metrics into the ``device_statistics`` and ``spoilage_results`` tables."""
    return {
        name: device_metrics.select(*schema.names)
        for name, schema in REPORT_TABLES.items()
    }


def _rebuild(
    archive: DataFrame, table_name: str, schema: StructType, output_dir: str | None
) -> DataFrame:
    spark = archive.sparkSession
    report_df = assess_devices(archive).select(*schema.names)
    if archive.select().isEmpty():
        return report_df
    return Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/{table_name}", schema
    ).replace(report_df)


@job
def device_statistics_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``device_statistics``: each truck's readings, temperature mean and spread, shocks and last-seen time.

    The stored table is left unchanged if the archive is empty.
    """
    return _rebuild(
        read_table(spark, data_dir, "telemetry"),
        "device_statistics",
        DEVICE_STATISTICS,
        output_dir,
    )


@job
def spoilage_results_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``spoilage_results``: each truck's cargo status, spoilage reason and financial loss.

    The stored table is left unchanged if the archive is empty.
    """
    return _rebuild(
        read_table(spark, data_dir, "telemetry"),
        "spoilage_results",
        SPOILAGE_RESULTS,
        output_dir,
    )


def build_risk_summary(device_metrics: DataFrame) -> DataFrame:
    """Build the report's risk summary table from device metrics."""
    risk = cargo.risk_level(
        cargo.is_breach("max_temp"), F.col("total_shocks") > 0, F.col("avg_temp")
    )
    return device_metrics.select(
        "device_id",
        "status",
        F.col("reason_detail").alias("spoilage_reason"),
        "avg_temp",
        "financial_loss",
        risk.alias("risk_level"),
        cargo.status_color(F.col("status")).alias("status_color"),
    )


@job
def device_risk_summary(
    spark: SparkSession, data_dir: str, view: str = ALL_TRUCKS
) -> DataFrame:
    """Return each truck's status, detailed spoilage reason, mean temperature, loss, risk level and status colour."""
    return build_risk_summary(
        assess_devices(read_table(spark, data_dir, "telemetry")).filter(
            matches_view(view)
        )
    )


def build_bubble_map(device_metrics: DataFrame) -> DataFrame:
    """Build the report's bubble map data from device metrics."""
    color = cargo.map_color(F.col("status"), F.col("avg_temp")).alias("map_color")
    return device_metrics.select(
        "device_id",
        "avg_latitude",
        "avg_longitude",
        "reading_count",
        "avg_temp",
        "status",
        "financial_loss",
        color,
    )


@job
def map_bubbles(
    spark: SparkSession, data_dir: str, view: str = ALL_TRUCKS
) -> DataFrame:
    """Return one map bubble per truck at its mean position, sized by reading count and coloured by status."""
    return build_bubble_map(
        assess_devices(read_table(spark, data_dir, "telemetry")).filter(
            matches_view(view)
        )
    )


def _measure_exprs(predicate: Column) -> dict[str, Column]:
    """Return aggregate expressions for the report's measures over the devices matching ``predicate``."""
    device_count = count_where(predicate)
    spoiled_count = count_where(predicate & (F.col("status") == "SPOILED"))
    return {
        "device_count": device_count,
        "spoiled_count": spoiled_count,
        "safe_count": device_count - spoiled_count,
        "reading_count": sum_or_zero(F.when(predicate, F.col("reading_count"))),
        "total_financial_risk": sum_or_zero(F.when(predicate, F.col("financial_loss"))),
        "spoilage_rate_pct": F.zeroifnull(
            F.try_divide(100.0 * spoiled_count, device_count)
        ),
        "avg_temp_variance": F.avg(F.when(predicate, F.col("temp_variance"))),
    }


def kpi_cards(device_metrics: DataFrame) -> DataFrame:
    """Aggregate device metrics into a single row for the report's KPI cards."""
    measures = _measure_exprs(F.lit(True))
    return device_metrics.agg(
        *(measure.alias(name) for name, measure in measures.items())
    ).drop("reading_count")


def summarize_saved_views(device_metrics: DataFrame) -> DataFrame:
    """Compute the measures for all saved views in a single aggregation. Empty views still produce a row."""
    view_structs = []
    for view in SAVED_VIEWS:
        measures = _measure_exprs(matches_view(view))
        view_structs.append(
            F.struct(
                F.lit(view).alias("view_name"),
                *(value.alias(name) for name, value in measures.items()),
            )
        )
    return (
        device_metrics.agg(F.array(*view_structs).alias("views"))
        .select(F.inline("views"))
        .drop("safe_count")
    )


@job
def status_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's measures for all trucks, spoiled trucks and safe trucks."""
    return summarize_saved_views(
        assess_devices(read_table(spark, data_dir, "telemetry"))
    )


@job
def bi_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all management report tables in a single pass over the archive, and return the KPI cards."""
    device_metrics = materialize(
        assess_devices(read_table(spark, data_dir, "telemetry"))
    )
    pages = {
        "kpi_cards": kpi_cards(device_metrics),
        "device_risk_summary": build_risk_summary(device_metrics),
        "map_bubbles": build_bubble_map(device_metrics),
    }
    return publish_tables({**build_report_tables(device_metrics), **pages}, output_dir)[
        "kpi_cards"
    ]


def reconcile_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """Compute reconciliation counts for the exported tables. Device and shock counts must match across all three."""
    has_device = F.isnotnull("device_id")
    shock_exprs = {
        "telemetry": (has_device & worker_flag(SHOCK)).cast("bigint"),
        "device_statistics": F.col("shock_events"),
        "spoilage_results": F.col("total_shocks"),
    }
    archive_counts, statistics_counts, results_counts = (
        exports[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("device_id").alias("device_count"),
            count_where(~has_device).alias("null_device_rows"),
            sum_or_zero(shock_expr).alias("shock_total"),
        )
        for name, shock_expr in shock_exprs.items()
    )
    return archive_counts.union(statistics_counts).union(results_counts)


@job
def bi_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive and both report tables as CSV with headers, then read them back and return their counts."""
    archive = read_table(spark, data_dir, "telemetry")
    tables = {
        "telemetry": archive,
        **build_report_tables(materialize(assess_devices(archive))),
    }
    export_dir = f"{resolve_output_dir(spark, output_dir)}/csv_export"
    exports = run_concurrently(
        spark,
        *(partial(export, df, name, export_dir, CSV) for name, df in tables.items()),
    )
    return reconcile_exports(dict(zip(tables, exports)))


def build_truck_page(readings: DataFrame, device_id: str | None) -> DataFrame:
    """Return one truck's legacy readings with their timestamp rank and the truck's temperature variance.

    The full table is scanned only once; ranks and variance are computed from the filtered rows.
    """
    history = materialize(
        readings.filter(F.col("device_id") == device_id).select(
            "device_id",
            "timestamp",
            *finite_columns("temp_c"),
            F.col("shock_event").eqNullSafe(True).alias("shock_event"),
            *finite_columns(*ACCEL_COLUMNS),
        )
    )
    # Each chunk covers up to 65,536 distinct seconds. Null timestamps go in a separate chunk that sorts last.
    chunk_id = F.coalesce(F.shiftright("timestamp", 16), F.lit(2**62))
    timestamps = ChunkedSequences.cut_by(
        history.select("device_id", "timestamp").distinct(),
        ["device_id"],
        ["timestamp"],
        chunk_id,
    )
    ranked = lookup_join(
        history, timestamps.scan(time_rank=row_number()), ["device_id", "timestamp"]
    )
    variance = history.select(sample_variance("temp_c")).scalar()
    return ranked.select(
        "device_id",
        "time_rank",
        *history.columns[1:],
        variance.alias("truck_temp_variance"),
    )


def find_busiest_device(readings: DataFrame) -> str | None:
    """Return the device ID with the most rows, breaking ties by code point order, or None if no row has a device ID."""
    counts = readings.filter(F.isnotnull("device_id")).groupBy("device_id").count()
    top_row = counts.orderBy(F.desc("count"), "device_id").first()
    return top_row.device_id if top_row else None


@job
def truck_drill_through(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Return one truck's temperature, shock and acceleration details. Defaults to the truck with the most rows."""
    readings = read_table(spark, data_dir, "legacy_readings")
    return build_truck_page(
        readings, find_busiest_device(readings) if device_id is None else device_id
    )
