"""A stored table with one row a key, kept in hash buckets.

A micro-batch rewrites only the buckets whose keys it touches.  Which batch wrote the
current files of each bucket is a small table of its own, with one row a bucket, and takes
effect with the batch's commit.  So readers see a batch whole or not at all, and a replayed
batch starts from the same files as before.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.streaming.versions import BatchVersions

BUCKET = "_bucket"


class BucketedTable:
    """The table ``name`` under ``root``, whose rows are told apart by ``keys``.

    ``buckets`` holds for the table's whole life.  Many buckets suit batches that touch few
    keys of a large table; a bucket too large for one file is written as several.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str], buckets: int = 32):
        self.spark = spark
        self.path = os.path.join(root, name)
        self.layout = f"{name}_layout"
        self.keys = keys
        self.buckets = buckets
        self.versions = BatchVersions(spark, root)
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _folder(self, bucket: int, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}", f"{BUCKET}={bucket}")

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        """The rows of some buckets, each as its batch wrote it."""
        folders = [self._folder(*place) for place in sorted(places.items())]
        return self.spark.read.parquet(*folders) if folders else None

    @staticmethod
    def _places(layout: DataFrame | None) -> dict[int, int]:
        """The batch that wrote each bucket: at most one row a bucket."""
        return {} if layout is None else {row.bucket: row.written_by for row in layout.collect()}

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Puts ``rows``, one a key, in the place of the stored rows with their keys."""
        before = self._places(self.versions.previous(self.layout, batch_id))
        new = rows.withColumn(BUCKET, F.pmod(F.hash(*self.keys), F.lit(self.buckets))).persist()
        try:
            touched = [row[0] for row in new.select(BUCKET).distinct().collect()]
            old = self._read({b: before[b] for b in touched if b in before})
            merged = new
            if old is not None:
                same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(new[k]) for k in self.keys])
                kept = old.join(new, same, "left_anti")
                merged = new.unionByName(kept.withColumn(BUCKET, F.pmod(F.hash(*self.keys), F.lit(self.buckets))))
            if touched:
                merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
                    os.path.join(self.path, f"batch_id={batch_id}")
                )
        finally:
            new.unpersist()
        after = before | {b: batch_id for b in touched}
        layout = self.spark.createDataFrame(sorted(after.items()), "bucket int, written_by long")
        self.versions.write(self.layout, batch_id, layout.coalesce(1))
        self.versions.commit(batch_id)
        self._tidy({self._folder(b, before[b]) for b in touched if b in before}, {self._folder(b, batch_id) for b in touched})

    def _tidy(self, replaced: set[str], written: set[str]) -> None:
        """Deletes what the batch before replaced.

        What this batch replaced stays for one more, for readers under way and in case the
        batch is replayed.  Only files that this object wrote are deleted; after a restart,
        those of the earlier run stay.
        """
        for folder in self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = (self._written - self._replaced) | written
        self._replaced = replaced & self._written

    def read(self) -> DataFrame | None:
        """The table after the last committed batch, or None before the first row."""
        return self._read(self._places(self.versions.latest(self.layout)))
