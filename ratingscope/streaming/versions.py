"""Per-micro-batch versions of small state tables kept by ``foreachBatch`` sinks.

A sink that folds each micro-batch into running figures writes the new figures as
version ``batch_id`` and then records the id in a commit log.  A replayed batch (after
a stop or a failure) rebuilds its version from the newest version committed *before*
it, so replays overwrite identical content: no loss and no double counting.  All
files live under a folder given by the caller, normally on shared storage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


class BatchVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"batch_id={int(batch_id)}")

    def last_committed(self, before: int | None = None) -> int | None:
        """The newest committed batch id, optionally only among ids below ``before``."""
        try:
            log = self.spark.read.parquet(os.path.join(self.root, COMMITS))
        except AnalysisException:
            return None
        if before is not None:
            log = log.filter(F.col("batch_id") < before)
        found = log.agg(F.max("batch_id")).first()[0]
        return None if found is None else int(found)

    def read(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._path(name, batch_id))

    def previous(self, name: str, batch_id: int) -> DataFrame | None:
        """The version of ``name`` committed last before ``batch_id``, if any."""
        found = self.last_committed(before=batch_id)
        return None if found is None else self.read(name, found)

    def latest(self, name: str) -> DataFrame | None:
        found = self.last_committed()
        return None if found is None else self.read(name, found)

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(name, batch_id))

    def commit(self, batch_id: int) -> None:
        row = self.spark.range(1).select(F.lit(int(batch_id)).cast("long").alias("batch_id"))
        row.write.mode("overwrite").parquet(self._path(COMMITS, batch_id))
