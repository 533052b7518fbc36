"""Where jobs that store results write them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from ratingscope.session import ensure_checkpoint_dir

OUTPUT_ROOT_KEY = "ratingscope.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder for stored results: ``ratingscope.output.dir`` if set, else a folder
    beside the shared checkpoint data (``spark.checkpoint.dir``)."""
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "ratingscope-output")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a storing job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex}")
