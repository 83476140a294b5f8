"""Batch and streaming readers for the input tables in a data directory.

A table ``name`` is resolved in the following order:

* ``name.parquet``, a Parquet file or directory;
* ``name.csv``, a CSV file or directory;
* ``name``, a table written by a frostline job, so one job's output directory can be another's data directory.
"""

from __future__ import annotations

import logging
import re
import urllib.parse
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from frostline.sources.files import HadoopDirectory
from frostline.sources.schemas import INPUTS
from frostline.sources.tables import (
    LOG_PART_GLOB,
    PART_GLOB,
    LogTable,
    Table,
    create_empty_df,
)

log = logging.getLogger(__name__)

# Micro-batch size limit when no file limit is set. Bounds the work lost if a job stops while processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

# CSV logs have no row IDs, so these columns are generated on read.
_ROW_ID_COLS = ("reading_id", "line_id", "sample_id")

# Bit widths of the batch ID, input partition ID and row offset packed into a generated row ID.
BATCH_BITS, PARTITION_BITS, ROW_BITS = 22, 14, 27

_CSV_STREAM_TABLES = ("staging_lines", "location_log", "sensor_ticks")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its fixed schema. Files are listed eagerly, so downstream queries see one snapshot."""
    directory = HadoopDirectory(spark, data_dir)
    schema = INPUTS[name]
    if directory.has(f"{name}.parquet"):
        return (
            spark.read.schema(schema)
            .parquet(f"{directory.path}/{name}.parquet")
            .to(schema)
        )
    if directory.has(f"{name}.csv"):
        return assign_row_ids(
            _read_csv(spark.read, f"{directory.path}/{name}.csv", schema), schema
        )
    if directory.has(name):
        log_table = LogTable(spark, f"{directory.path}/{name}", schema)
        return (
            log_table
            if log_table.groups()
            else Table(spark, log_table.folder.path, schema)
        ).read()
    if missing_ok:
        return create_empty_df(spark, schema)
    raise FileNotFoundError(f"no table {name} in {directory.path}")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Map each file of an input table to a version (size and modification time) that changes when it is rewritten."""
    files = _escape_glob_paths(
        map(urllib.parse.unquote, read_table(spark, data_dir, name).inputFiles())
    )
    if not files:
        return {}
    files_df = spark.read.format("binaryFile").load(files)
    return dict(
        files_df.select(
            "path", F.concat_ws("@", "length", F.unix_micros("modificationTime"))
        ).collect()
    )


def read_files(
    spark: SparkSession, name: str, files: list[str], batch_id: int
) -> DataFrame:
    """Read a subset of the files from ``list_table_files``. CSV rows get IDs derived from ``batch_id``."""
    schema = INPUTS[name]
    patterns = _escape_glob_paths(files)
    if f"/{name}.csv/" in f"{files[0]}/":
        return assign_row_ids(_read_csv(spark.read, patterns, schema), schema, batch_id)
    return spark.read.schema(schema).parquet(*patterns).to(schema)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, which idles until files arrive.

    Staging lines, the location log and sensor ticks may arrive as either Parquet or CSV. CSV rows have null row IDs;
    use ``assign_row_ids`` to populate them in each micro-batch.
    """
    directory = HadoopDirectory(spark, data_dir)
    schema = INPUTS[name]
    if not directory.has():
        log.warning("no folder %s yet", directory.path)
    job_output_globs = (
        []
        if directory.has(f"{name}.parquet")
        else [f"{name}/{PART_GLOB}", f"{name}/{LOG_PART_GLOB}"]
    )
    # File streams don't accept the path of a single file, but do accept a glob that matches only that file.
    globs = ",".join([f"{name}.parquet", *job_output_globs])
    df = (
        _create_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(f"{directory.path}/{{{globs}}}")
    )
    if name not in _CSV_STREAM_TABLES:
        return df
    csv_df = _read_csv(
        _create_stream_reader(spark, max_files_per_batch),
        f"{directory.path}/{{{name}.csv}}",
        schema,
    )
    return df.unionByName(csv_df, allowMissingColumns=True)


def stream_log(table: LogTable, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream the batches appended to a Parquet log table. The stream idles until a batch arrives."""
    parts_glob = f"{table.folder.path}/{LOG_PART_GLOB}"
    return (
        _create_stream_reader(table.spark, max_files_per_batch)
        .schema(table.schema)
        .parquet(parts_glob)
    )


def assign_row_ids(
    rows: DataFrame, schema: StructType, batch_id: int | None = None
) -> DataFrame:
    """Generate unique IDs for CSV rows if the schema starts with a row ID column. Existing IDs are preserved.

    A batch that overflows its ID range fails instead of producing duplicate IDs.
    """
    id_col = schema.names[0]
    row_id = F.monotonically_increasing_id()
    if id_col not in _ROW_ID_COLS:
        return rows
    if batch_id is not None:
        # monotonically_increasing_id stores the row offset in the lower 33 bits and the partition ID above them.
        rows = rows.withColumn("_number", row_id)
        partition = F.shiftright("_number", 33)
        offset = F.col("_number") % (1 << 33)
        in_range = (
            (partition < 1 << PARTITION_BITS)
            & (offset < 1 << ROW_BITS)
            & F.lit(batch_id < 1 << BATCH_BITS)
        )
        overflow_error = F.raise_error(
            f"batch {batch_id} has run out of row numbers; take fewer files per batch"
        )
        packed_id = (
            F.shiftleft(partition + (batch_id << PARTITION_BITS), ROW_BITS) + offset
        )
        row_id = F.when(in_range, packed_id).otherwise(overflow_error)
    with_ids_df = rows.withColumn(
        id_col, F.coalesce(id_col, row_id) if id_col in rows.columns else row_id
    )
    return with_ids_df.select(
        id_col,
        *(column for column in rows.columns if column not in (id_col, "_number")),
    )


def _escape_glob_paths(paths: Iterable[str]) -> list[str]:
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]


def _create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    if max_files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _read_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    schema: StructType,
) -> DataFrame:
    """Parse CSV with an optional header into typed columns. Logs validated downstream are returned as raw lines."""
    if "line" in schema.names:
        return reader.text(path).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id", "value AS line"
        )
    csv_schema = StructType(
        [field for field in schema if field.name not in _ROW_ID_COLS]
    )
    lines_df = reader.text(path).filter(
        ~F.col("value").isin("", ",".join(csv_schema.names))
    )
    return lines_df.select(
        F.inline(F.array(F.from_csv("value", csv_schema.toDDL(), {"escape": '"'})))
    )
