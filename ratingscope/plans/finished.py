"""Which outputs a stopped job had finished, so that the next start need not write them again."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.quality import row_digest


def contents(df: DataFrame) -> str:
    """Differs between frames with other columns or other rows; the order of rows is left out."""
    sums = [F.sum(d.cast("decimal(20,0)")) for d in row_digest(df.columns)]
    return repr((df.dtypes, *df.agg(F.count(F.lit(1)), *sums).first()))


class FinishedOutputs:
    """Notes under ``path`` on the outputs that a job has finished.

    ``job`` stands for the job's inputs and settings.  An output is kept only if it was
    finished for the same job and its files have not changed since.  A job that has ended
    forgets its notes, so the next one writes everything anew.
    """

    def __init__(self, spark: SparkSession, path: str, job: str) -> None:
        self.spark, self.path, self.job = spark, path, job
        self.noted: list[str] = []

    def _files(self, paths: list[str]) -> str:
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        return contents(files.select("path", "length", "modificationTime"))

    def _note(self, name: str, *note: tuple[str, str]) -> None:
        rows = self.spark.createDataFrame(list(note), "job string, files string")
        rows.coalesce(1).write.mode("overwrite").json(os.path.join(self.path, name))

    def has(self, name: str, paths: list[str]) -> bool:
        """Whether the output ``name``, stored under ``paths``, can be kept."""
        try:
            note = self.spark.read.schema("job string, files string").json(os.path.join(self.path, name)).first()
            return note is not None and note["job"] == self.job and note["files"] == self._files(paths)
        except AnalysisException:  # no note, or an output is gone
            return False

    def write(self, name: str, paths: list[str], write: Callable[[], None]) -> None:
        """Writes an output, unless it can be kept."""
        self.noted.append(name)
        if not self.has(name, paths):
            write()
            self._note(name, (self.job, self._files(paths)))

    def end(self) -> None:
        for name in self.noted:
            self._note(name)
