"""A single per-device aggregation from which both report tables and all report metrics are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import cargo
from frostline.functions.flags import SHOCK, worker_flag
from frostline.functions.numbers import count_where, finite_columns

_COUNT_COLUMNS = (
    "reading_count",
    "temp_count",
    "latitude_count",
    "longitude_count",
    "breach_count",
    "total_shocks",
)
_SUM_COLUMNS = ("temp_sum", "latitude_sum", "longitude_sum")

TOTALS_SCHEMA = ", ".join(
    [
        "device_id string",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(
            f"{name} double"
            for name in (*_SUM_COLUMNS, "temp_scatter", "min_temp", "max_temp")
        ),
        "last_seen string",
    ]
)


def device_totals(readings_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming readings into mergeable totals per non-null ``device_id``, using finite values only."""
    cleaned_df = readings_df.filter(F.isnotnull("device_id")).select(
        "device_id",
        "ingested_at",
        *finite_columns("temp_c", "latitude", "longitude"),
        worker_flag(SHOCK).alias("is_shock"),
    )
    return cleaned_df.groupBy("device_id").agg(
        F.count("*").alias("reading_count"),
        F.count("temp_c").alias("temp_count"),
        F.count("latitude").alias("latitude_count"),
        F.count("longitude").alias("longitude_count"),
        count_where(cargo.is_breach("temp_c")).alias("breach_count"),
        count_where("is_shock").alias("total_shocks"),
        F.sum("temp_c").alias("temp_sum"),
        F.sum("latitude").alias("latitude_sum"),
        F.sum("longitude").alias("longitude_sum"),
        (F.var_pop("temp_c") * F.count("temp_c")).alias("temp_scatter"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.max("ingested_at").alias("last_seen"),
    )


def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge existing and new totals, returning only the devices present in ``new_df``.

    ``temp_scatter`` (the sum of squared deviations) uses the parallel variance formula of Chan, Golub and LeVeque.
    """
    mean = F.try_divide("temp_sum", "temp_count")
    weight = F.try_divide(
        F.min("temp_count").cast("double") * F.max("temp_count"), F.sum("temp_count")
    )
    union_df = existing_df.withColumn("is_later", F.lit(False)).unionByName(
        new_df.withColumn("is_later", F.lit(True))
    )
    merged_df = union_df.groupBy("device_id").agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *_SUM_COLUMNS)),
        (F.sum("temp_scatter") + weight * F.pow(F.max(mean) - F.min(mean), 2)).alias(
            "temp_scatter"
        ),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("last_seen").alias("last_seen"),
        F.bool_or("is_later").alias("is_later"),
    )
    return merged_df.filter("is_later").drop("is_later")


def compute_device_metrics(totals_df: DataFrame) -> DataFrame:
    """Return one row per device with all columns of ``device_statistics`` and ``spoilage_results``."""
    is_spoiled = cargo.is_spoiled()
    variance = F.expr(
        "CASE WHEN min_temp < max_temp THEN try_divide(temp_scatter, temp_count - 1) ELSE 0D END"
    )
    return totals_df.select(
        "device_id",
        "reading_count",
        *(
            F.zeroifnull(F.try_divide(f"{name}_sum", f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in ("temp", "latitude", "longitude")
        ),
        variance.alias("temp_variance"),
        F.sqrt(variance).alias("temp_std_dev"),
        F.col("total_shocks").alias("shock_events"),
        "last_seen",
        "max_temp",
        "total_shocks",
        F.when(is_spoiled, "Critical Breach")
        .otherwise("None")
        .alias("spoilage_reason"),
        cargo.status(is_spoiled).alias("status"),
        cargo.financial_loss(is_spoiled).alias("financial_loss"),
        cargo.spoilage_causes(
            cargo.is_breach("max_temp"), F.col("total_shocks") > 0
        ).alias("reason_detail"),
        (F.col("breach_count") + F.col("total_shocks")).alias("spoilage_count"),
    )
