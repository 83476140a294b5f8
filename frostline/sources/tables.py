"""Output tables with atomic, idempotent batch writes, so a job can be stopped and retried at any point.

A table is a directory of parts, ``part=<first>-<last>``, each holding the rows for a range of batch IDs. Parts are
immutable and are committed atomically by writing to a hidden path and renaming it. A part supersedes any part whose
range it covers. This makes three operations atomic for readers:

* appending batch ``n`` adds part ``n-n``, unless a part already covers it;
* overwriting the table adds a part that covers all others;
* compacting adds one part with the rows of several.

A table supports one writer at a time and, like streaming checkpoints, requires a file system with atomic renames.
"""

from __future__ import annotations

import itertools
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.operators.joins import lookup_join
from frostline.session import resolve_output_dir, run_concurrently
from frostline.sources.files import PARQUET, FileFormat, HadoopDirectory

# Number of same-tier parts compacted into one. A row is rewritten once each time the table grows by this factor.
MERGE_FACTOR = 16

# Log tables group their parts into subdirectories of this many batches to bound directory size.
BATCHES_PER_GROUP = 1000

PART_GLOB = "part=*"
LOG_PART_GLOB = "batches=*/part=*"
_PART_NAME_PATTERN = re.compile(r"part=(\d{12})-(\d{12})")

# The rename commits a part, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Part(NamedTuple):
    """The inclusive range of batch IDs that a part covers."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"part={self.first:012d}-{self.last:012d}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, such as job metadata."""
    structs = (F.struct(*map(F.lit, row)).cast(schema) for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


class Table:
    """A table read as the union of its live (not superseded) parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        """If ``schema`` is omitted, it is inferred from the rows written or from the table's Parquet files."""
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = partition_by
        self._written: set[Part] = set()
        self._numbering = threading.Lock()

    def parts(self) -> list[Part]:
        """Return the live parts, oldest first."""
        live_parts: list[Part] = []
        for part in sorted(
            self._all_parts(), key=lambda part: (part.first, -part.last)
        ):
            if not live_parts or part.last > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def live_paths(self) -> list[str]:
        """Return the paths of the live parts, for tools that read the files directly."""
        return self._paths(self.parts())

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded parts, which no new reader will open, for storage retention policies."""
        return self._paths(sorted(set(self._all_parts()) - set(self.parts())))

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return any(part.first <= batch_id <= part.last for part in self._all_parts())

    def next_batch_id(self) -> int:
        """Return the ID that follows the latest committed batch."""
        return max((part.last + 1 for part in self._all_parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot or, when replaying a batch, the snapshot preceding batch ``before``."""
        return self._rows(self._parts_before(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, provided its part has not been compacted."""
        return self._rows([Part(batch_id, batch_id)])

    def read_matching(
        self, keys_df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, semi-joined with ``keys_df`` on ``join_keys``.

        If a join key is also a partition column, such as a date, only the matching partitions are scanned.
        """
        parts = self._parts_before(before)
        return (
            self._matching(self._rows(parts), keys_df, join_keys)
            if parts
            else self._rows(parts)
        )

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch unless it is already committed. Return whether it was written."""
        self.schema = self.schema or rows.schema
        is_new = not self.holds(batch_id)
        if is_new:
            self._write(Part(batch_id, batch_id), self._arrange(rows))
        return is_new

    def add(self, rows: DataFrame) -> None:
        """Append rows as the next batch."""
        with self._numbering:
            self.append(self.next_batch_id(), rows)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` unless the batch is already committed, then read the table back."""
        self.schema = self.schema or rows.schema
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        if not self.holds(batch_id):
            self._write(Part(0, batch_id), self._arrange(rows))
        return self.read()

    def compact(self) -> None:
        """Compact all live parts into one."""
        self._merge(self.parts())

    def tidy(self, batch_id: int) -> None:
        """Run tiered compaction if it is due. Streams call this before each batch, when all earlier ones are final.

        Superseded parts are retained until the next compaction, which gives in-flight readers time to finish.
        """
        span = 1
        while batch_id and batch_id % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        if span > 1:
            self.remove_own_superseded()
            self._merge(
                [
                    part
                    for part in self._parts_before(batch_id)
                    if part.first >= batch_id - span
                ]
            )

    def remove_own_superseded(self) -> None:
        """Delete the superseded parts written by this instance. Parts from other runs are listed but never deleted."""
        for part in self._written - set(self.parts()):
            self.folder.remove(self._place(part))
            self._written.remove(part)

    def _place(self, part: Part) -> str:
        return part.name

    def _all_parts(self) -> list[Part]:
        return self._parts_in("")

    def _parts_in(self, subdir: str) -> list[Part]:
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names(subdir))
        )
        return [Part(int(match[1]), int(match[2])) for match in matches]

    def _parts_before(self, batch_id: int | None) -> list[Part]:
        return [
            part for part in self.parts() if batch_id is None or part.last < batch_id
        ]

    def _paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self.folder.path}/{self._place(part)}" for part in parts]

    def _scan(self, parts: Sequence[Part], schema: StructType | None) -> DataFrame:
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"no table at {self.folder.path}")
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        return reader.load(self._paths(parts), schema=schema, basePath=self.folder.path)

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts, self.schema).drop("batches", "part")

    def _matching(
        self, df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        for name in set(self.partition_by) & set(join_keys):
            df = df.filter(
                F.col(name).isin(
                    [value for (value,) in keys_df.select(name).distinct().collect()]
                )
            )
        return lookup_join(
            df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, if any, to write few files while still splitting skewed partitions."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Return the rows of ``parts``, rebalanced for writing as one compacted part."""
        return self._rows(parts).hint("rebalance", *self.partition_by)

    def _merge(self, parts: Sequence[Part]) -> None:
        if len(parts) > 1:
            self._write(Part(parts[0].first, parts[-1].last), self._merged(parts))

    def _write(self, part: Part, rows: DataFrame) -> None:
        part_path = self._place(part)
        pending_path = part_path.replace(part.name, f"_pending-{uuid.uuid4().hex}")
        options = {**self.file_format.write_options, **_NO_SUCCESS_MARKER}
        writer = rows.write.format(self.file_format.name).options(**options)
        writer.save(
            f"{self.folder.path}/{pending_path}",
            partitionBy=list(self.partition_by) or None,
        )
        self.folder.rename(pending_path, part_path)
        self._written.add(part)


class LogTable(Table):
    """An append-only table with one part per batch, because downstream streams tail its files or copy its batches.

    A batch's path is derived from its ID, so appending or copying one needs no directory listing at any log size.
    """

    _next: int | None = None

    def groups(self) -> list[str]:
        """Return the subdirectories that contain the parts, oldest first."""
        return sorted(
            name for name in self.folder.names() if name.startswith("batches=")
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self.folder.has(self._place(Part(batch_id, batch_id)))

    def next_batch_id(self) -> int:
        """Return the ID that follows the latest batch. Only the first call lists parts, and only in the last group."""
        if self._next is None:
            latest_parts = next(
                filter(None, map(self._parts_in, reversed(self.groups()))), []
            )
            self._next = max((part.last + 1 for part in latest_parts), default=0)
        self._next = next(
            itertools.filterfalse(self.holds, itertools.count(self._next))
        )
        return self._next

    def tidy(self, batch_id: int) -> None:
        """Skip compaction to keep one part per batch."""

    def _place(self, part: Part) -> str:
        return f"batches={part.first - part.first % BATCHES_PER_GROUP:012d}/{part.name}"

    def _all_parts(self) -> list[Part]:
        return [part for group in self.groups() for part in self._parts_in(group)]

    def _write(self, part: Part, rows: DataFrame) -> None:
        super()._write(part, rows)
        self._next = max(self.next_batch_id(), part.last + 1)


class UpsertTable(Table):
    """A merge-on-read table with one row per key. Batches store only changes; reads take each key's latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        """``schema`` may be omitted only for an existing table. ``partition_by`` must be a subset of ``keys``."""
        schema = schema or Table(spark, path).read().drop("_deleted").schema
        super().__init__(spark, path, schema, partition_by=partition_by)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        self.append(
            batch_id, rows.select(*self.schema.names, F.lit(False).alias("_deleted"))
        )

    def revise(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, upserting changes and deleting keys no longer present."""
        before_df = old_df.select(*self.keys, F.struct(*self.values).alias("_old"))
        after_df = new_df.select(*self.keys, F.struct(*self.values).alias("_new"))
        changes_df = after_df.join(before_df, self.keys, "full").filter(
            "NOT _old <=> _new"
        )
        self.append(
            batch_id,
            changes_df.select(*self.keys, "_new.*", F.isnull("_new").alias("_deleted")),
        )

    def read_matching(
        self, keys_df: DataFrame, join_keys: Sequence[str], before: int
    ) -> DataFrame:
        """Read matching rows, filtering before deduplication. ``join_keys`` must be a subset of the table's keys."""
        parts = self._parts_before(before)
        return (
            self._current(
                self._matching(self._changes(parts), keys_df, join_keys), parts
            )
            if parts
            else self._rows(parts)
        )

    def _changes(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(
            parts,
            StructType([*self.schema]).add("part", "string").add("_deleted", "boolean"),
        )

    def _latest(self, changes_df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        if len(parts) < 2:
            return changes_df.drop("part")
        latest_version = F.max_by(F.struct(*self.values, "_deleted"), "part")
        return (
            changes_df.groupBy(*self.keys)
            .agg(latest_version.alias("_latest"))
            .select(*self.keys, "_latest.*")
        )

    def _current(self, changes_df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return (
            self._latest(changes_df, parts)
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        return self._current(self._changes(parts), parts)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        latest_df = self._latest(self._changes(parts), parts)
        # Tombstones must be retained while an older part may still contain the deleted key.
        return self._arrange(
            latest_df.filter("NOT _deleted") if parts[0].first == 0 else latest_df
        )


class RollupTable(Table):
    """A table of per-key aggregates, to which each batch appends its partial aggregates.

    Writing a batch needs no lookups or in-memory state, however late its rows are. Partial aggregates are merged on
    read and during compaction, and filters on the keys are pushed down to the file scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]],
    ):
        """``combine`` maps each non-key column to the aggregate function that merges its partial aggregates."""
        super().__init__(spark, path, schema)
        self.keys = keys
        self.combine = combine

    def roll_in(self, batch_id: int, partials_df: DataFrame) -> None:
        """Aggregate a batch by key and append it. The batch may contain any number of partial aggregates per key."""
        self.append(batch_id, self._combined(partials_df))

    def _combined(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.combine.items())
        )

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        partials_df = super()._rows(parts)
        return partials_df if len(parts) < 2 else self._combined(partials_df)


def publish_table(rows: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Overwrite a table in the output directory and read it back."""
    spark = rows.sparkSession
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/{name}").replace(rows)


def publish_tables(
    tables: dict[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Overwrite several tables in the output directory concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    output_path = resolve_output_dir(spark, output_dir)
    write_tasks = [
        lambda name=name: publish_table(tables[name], name, output_path)
        for name in tables
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def export(
    rows: DataFrame, name: str, output_dir: str | None, file_format: FileFormat
) -> DataFrame:
    """Write ``rows`` to a plain directory, for tools that don't support the part layout, and read them back.

    The previous export stays in place until the new one is complete, and is then renamed to ``_replaced-NAME-...``.
    """
    spark = rows.sparkSession
    directory = HadoopDirectory(spark, resolve_output_dir(spark, output_dir))
    run_id = uuid.uuid4().hex
    rows.write.format(file_format.name).options(**file_format.write_options).save(
        f"{directory.path}/_pending-{run_id}"
    )
    if directory.has(name):
        directory.rename(name, f"_replaced-{name}-{run_id}")
    directory.rename(f"_pending-{run_id}", name)
    reader = spark.read.format(file_format.name).options(**file_format.read_options)
    return reader.load(f"{directory.path}/{name}", schema=rows.schema)
