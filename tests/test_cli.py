"""The command-line entry point runs a named job and writes its result."""

import os

from ratingscope.__main__ import main


def test_query_command_writes_result(spark, data_root, scratch):
    out = os.path.join(scratch, "ranking")
    main(["query", "class_ranking", os.path.join(data_root, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).orderBy("efficiency_rank").collect()
    assert rows and rows[0].efficiency_rank == 1
