"""Streaming jobs over a feed split into several files, with stops and restarts."""

import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import normalized_rows
from ratingscope.operators import benchmarks as bm
from ratingscope.operators import cleaning, quality
from ratingscope.streaming import feed as sfeed
from ratingscope.streaming import jobs as sjobs

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(spark, data_root, tmp_path_factory):
    """The odd-rows feed cut into PARTS files in id order (written once per module)."""
    src = spark.read.parquet(os.path.join(data_root, "odd", "rating_submissions.parquet"))
    staged = str(tmp_path_factory.mktemp("feed-staged"))
    ranked = src.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("submission_id", "received_at")))
    files = []
    for i in range(1, PARTS + 1):
        out = os.path.join(staged, f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(os.path.join(out, name))
    return src, files


def deliver(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"rating_submissions-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)
            time.sleep(0.05)


def stop_after_batches(query, batches, timeout=120):
    start = time.time()
    while time.time() - start < timeout:
        progress = query.lastProgress
        if progress and progress["batchId"] >= batches - 1:
            break
        time.sleep(0.2)
    query.stop()


def test_clean_ingest_survives_stop_and_restart(spark, feed_parts, scratch):
    src, files = feed_parts
    source, out, ck = (os.path.join(scratch, x) for x in ("source", "out", "ck"))
    deliver(files, source, 2)
    q = sjobs.start_clean_ingest(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), out, ck, available_now=False)
    stop_after_batches(q, 1)
    deliver(files, source, PARTS)
    sfeed.run_available(sjobs.start_clean_ingest(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), out, ck))
    got = sjobs.read_ingested(spark, out)
    expected = cleaning.clean_table(src, tokens=False)
    assert got.count() == expected.count()
    assert normalized_rows(got.collect()) == normalized_rows(expected.collect())


def test_quality_counters_across_batches_and_restart(spark, feed_parts, scratch):
    src, files = feed_parts
    source, state, ck = (os.path.join(scratch, x) for x in ("source", "state", "ck"))
    deliver(files, source, 2)
    sfeed.run_available(sjobs.start_quality_counters(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    deliver(files, source, PARTS)
    sfeed.run_available(sjobs.start_quality_counters(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    final = sjobs.published_counters(spark, state).first()
    assert final == quality.quality_report(src, tokens=False).first()
    previous = None
    for b in range(PARTS):
        row = sjobs.published_counters(spark, state, b).first()
        assert row.rows_clean + row.invalid_rows_removed == row.rows_raw
        if previous is not None:
            assert all(x >= y for x, y in zip(row, previous))
        previous = row


def test_model_year_upsert_keeps_one_row_per_key(spark, feed_parts, scratch):
    src, files = feed_parts
    source, state, ck = (os.path.join(scratch, x) for x in ("source", "state", "ck"))
    deliver(files, source, 1)
    sfeed.run_available(sjobs.start_model_year_upsert(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    deliver(files, source, PARTS)
    sfeed.run_available(sjobs.start_model_year_upsert(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    table = sjobs.stored_model_years(spark, state)
    keys = ["manufacturer", "model", "year"]
    assert table.count() == table.select(*keys).distinct().count()
    expected = bm.model_year_medians(cleaning.clean_table(src, tokens=False))
    assert normalized_rows(table.select(*expected.columns).collect()) == normalized_rows(expected.collect())


def test_year_balance_after_restart(spark, feed_parts, scratch):
    src, files = feed_parts
    source, state, ck = (os.path.join(scratch, x) for x in ("source", "state", "ck"))
    deliver(files, source, 3)
    sfeed.run_available(sjobs.start_year_balance(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    deliver(files, source, PARTS)
    sfeed.run_available(sjobs.start_year_balance(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), state, ck))
    got = sjobs.published_year_balance(spark, state).collect()
    expected = bm.year_balance(cleaning.clean_table(src, tokens=False)).collect()
    assert normalized_rows(got) == normalized_rows(expected)


def test_a_row_repeated_within_a_batch_is_merged_before_the_shuffle(spark, feed_parts, scratch):
    src, files = feed_parts
    source, ck = (os.path.join(scratch, x) for x in ("source", "ck"))
    deliver(files, source, PARTS)
    firsts = sjobs.first_seen(sfeed.read_feed_stream(spark, source, max_files_per_trigger=1), ["lab", "year"])
    seen = []

    def keep(batch, batch_id):
        seen.extend(tuple(row) for row in batch.collect())

    query = firsts.writeStream.option("checkpointLocation", ck).outputMode("update").trigger(availableNow=True).foreachBatch(keep).start()
    sfeed.run_available(query)
    plan = query._jsq.explainInternal(False)
    expected = {tuple(row) for row in src.select("lab", "year").distinct().collect()}
    assert len(seen) == len(expected) and set(seen) == expected
    # Read from the top: state, then the shuffle, then a partial aggregation below it.
    assert "HashAggregate" in plan[plan.index("Exchange") :]


def test_bucketed_table_rewrites_and_keeps_only_touched_buckets(spark, scratch):
    from ratingscope.streaming.buckets import BucketedTable

    def rows(pairs):
        return spark.createDataFrame(pairs, "name string, value int")

    def folders():
        return {(b, k) for b in os.listdir(os.path.join(scratch, "t")) for k in os.listdir(os.path.join(scratch, "t", b)) if "=" in k}

    table = BucketedTable(spark, scratch, "t", ["name"], buckets=8)
    assert table.read() is None
    table.upsert(rows([(f"n{i}", 0) for i in range(40)] + [(None, 0)]), 0)
    first = folders()
    table.upsert(rows([("n1", 1), (None, 1)]), 1)
    assert 1 <= len(folders() - first) <= 2
    # A replay of the same batch gives the same table.
    BucketedTable(spark, scratch, "t", ["name"], buckets=8).upsert(rows([("n1", 1), (None, 1)]), 1)
    table.upsert(rows([("n1", 2), ("new", 2)]), 2)
    table.upsert(rows([]), 3)
    expected = {f"n{i}": 0 for i in range(40)} | {"n1": 2, None: 1, "new": 2}
    got = table.read().collect()
    assert len(got) == len(expected) and {r.name: r.value for r in got} == expected
    # Each bucket has its current files; what a batch replaced is gone one batch later.
    assert len(folders()) == len({bucket for _, bucket in folders()})
