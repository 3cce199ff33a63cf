"""Dense keys under any partitioning, staged publishing, and the shape of the plans."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.credentials import backend, hashing_partitions
from contentmill.operators.keys import assign_surrogate_keys, range_partition
from contentmill.plans import catalog, convert
from contentmill.plans.migration import Migration
from contentmill.session import at_once
from contentmill.sources.sinks import published_paths, read_published, stage_tables
from contentmill.sources.tables import load_sources

from golden import BASE, frames, rows


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_keys_are_one_to_n_in_order(spark, parts):
    # Skewed input: a third of the rows share one leading key, with nulls and exact repeats.
    data = [(7, i % 5) for i in range(300)] + [(i, None) for i in range(600)] + [(None, 1)] * 20
    df = spark.createDataFrame(data, "a bigint, b bigint").repartition(parts)
    keyed = assign_surrogate_keys(df, ["a", "b"]).collect()
    assert sorted(r["id"] for r in keyed) == list(range(1, len(data) + 1))
    ordered = [(r["a"], r["b"]) for r in sorted(keyed, key=lambda r: r["id"])]
    nulls_first = sorted(data, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or 0))
    assert ordered == nulls_first


def test_rerun_gives_same_rows(spark):
    one = Migration(frames(spark), MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4))
    two = Migration(frames(spark), MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4))
    for name in ("posts", "tag_post", "events"):
        a, b = getattr(one, name), getattr(two, name)
        assert sorted(a.collect()) == sorted(b.collect())
    pa = {r["id"]: r["password"] for r in one.users.collect()}
    pb = {r["id"]: r["password"] for r in two.users.collect()}
    assert pa.keys() == pb.keys() and all(pa[k] != pb[k] for k in pa)


def test_publish_all_or_nothing(spark, scratch):
    cfg = MigrationConfig(uploads_base_url=BASE, cost=4)
    first = convert.convert_all(spark, frames(spark), scratch, cfg)
    assert first.published
    assert {r["table"]: r["rows"] for r in first.summary.collect()} == {
        "users": 2, "posts": 4, "tags": 1, "tag_post": 1, "categories": 2, "category_post": 3,
        "event_types": 2, "event_places": 2, "events": 4}
    before = published_paths(spark, scratch)
    # A second run with a corrupt payload under on_error=fail publishes nothing.
    data = rows()
    data["wp_postmeta"] = [(i, p, k, v[:30] if k == "afisha-option" else v) for i, p, k, v in data["wp_postmeta"]]
    with pytest.raises(convert.RunBlocked) as blocked:
        convert.convert_all(spark, frames(spark, data), scratch, cfg)
    failed = blocked.value.result
    assert not failed.published and "corrupt" in failed.reason
    assert published_paths(spark, scratch) == before
    assert read_published(spark, scratch, "events").count() == 4
    # The same rows summarised either way.
    assert {r["table"]: r["rows"] for r in failed.summary.collect()} == \
        {r["table"]: r["rows"] for r in first.summary.collect()}


def test_group_runs_against_stored_users(spark, scratch):
    cfg = MigrationConfig(uploads_base_url=BASE, cost=4, allow_violations=True)
    src = frames(spark)
    convert.convert_users(spark, src, scratch, cfg)
    posts = convert.convert_posts(spark, src, scratch, cfg)
    assert posts.published
    stored = read_published(spark, scratch, "posts")
    assert sorted((r["wp_id"], r["user_id"]) for r in stored.collect()) == [(10, 2), (11, 1), (12, 1), (14, 2)]
    assert "users" in published_paths(spark, scratch)


def test_no_plaintext_secret_is_written(spark, scratch):
    cfg = MigrationConfig(uploads_base_url=BASE, cost=4)
    run = convert.convert_users(spark, frames(spark), scratch, cfg)
    users = spark.read.parquet(run.paths["users"])
    assert "admin_2015-03-01 10:00:00" not in " ".join(str(v) for r in users.collect() for v in r)
    assert backend().verify(b"admin_2015-03-01 10:00:00", users.filter("wp_id = 3").first()["password"])


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = catalog.pivot_listing_metadata(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(meta_key" in plan
    assert "ReadSchema: struct<post_id:bigint,meta_key:string,meta_value:string>" in plan


def test_python_runs_only_for_payloads_and_hashes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    m = Migration(load_sources(spark, folder), catalog.REJECTING)
    for df in (m.posts, m.tag_post, m.categories, m.event_types):
        assert "ArrowEvalPython" not in df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in m.listing_patch()._jdf.queryExecution().executedPlan().toString()


def test_key_assignment_broadcasts_only_partition_offsets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = catalog.migrate_posts(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "_row_part" in plan
    assert df.select(F.max("id")).first()[0] == df.count()


def test_keys_are_assigned_without_article_bodies(spark):
    m = Migration(frames(spark), MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4))
    for df in (m.posts_detail, m.events_detail):
        assert not {"content", "title", "excerpt"} & set(df.columns)
    assert "ArrowEvalPython" not in m.users_unhashed._jdf.queryExecution().executedPlan().toString()
    assert [r[0] for r in m.users_unhashed.selectExpr("length(password)").collect()] == [60, 60]


def test_hashing_partitions_grow_with_rows_and_cost(spark):
    small = spark.range(10)
    assert hashing_partitions(small) >= spark.sparkContext.defaultParallelism
    big = spark.range(1_000_000)
    assert hashing_partitions(big, cost=10) == 500
    assert hashing_partitions(big, cost=12) == 2000


def test_run_of_equal_keys_spans_partitions(spark):
    # A third of the rows are one repeated row.
    data = [(5, 5)] * 3000 + [(i, i) for i in range(6000)]
    df = spark.createDataFrame(data, "a bigint, b bigint").repartition(4)
    # Adaptive execution would merge these small partitions; keep them apart to see the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = range_partition(df, ["a", "b"]).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in sizes) == len(data)
    assert max(r["count"] for r in sizes) < 3000


def test_steps_run_side_by_side_and_errors_are_raised(spark):
    both = threading.Barrier(2)
    assert sorted(at_once(spark, [lambda: both.wait(60)] * 2)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, [lambda: spark.range(3).count(), lambda: 1 // 0])


def test_tables_are_written_side_by_side(spark, scratch):
    def meeting(own: str, other: str):
        def rows(batches):
            open(os.path.join(scratch, own), "w").close()
            end = time.time() + 60
            while not os.path.exists(os.path.join(scratch, other)) and time.time() < end:
                time.sleep(0.1)
            for batch in batches:
                yield batch.assign(met=os.path.exists(os.path.join(scratch, other)))
        return spark.range(1).coalesce(1).mapInPandas(rows, "id long, met boolean")

    paths = stage_tables({"a": meeting("a", "b"), "b": meeting("b", "a")}, f"{scratch}/store", "run")
    assert list(paths) == ["a", "b"]
    assert [spark.read.parquet(p).first().met for p in paths.values()] == [True, True]
