"""Temporary tables for a job's intermediate results."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from frostline.session import get_shared_dir
from frostline.sources.files import HadoopDirectory


class Workspace:
    """Intermediate Parquet tables in the shared directory that survive executor loss and are deleted on context exit.

    Unlike checkpoints, these tables support column pruning and give the planner accurate size statistics. A checkpoint
    keeps its plan's size estimate, which iterative joins multiply until planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession):
        self._shared = HadoopDirectory(spark, get_shared_dir(spark))
        self._name = f"workspace-{uuid.uuid4().hex}"
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._shared.remove(self._name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        path = f"{self._shared.path}/{self._name}/{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
