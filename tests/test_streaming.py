"""Streaming sign-up validation gives the same findings as the batch job."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from contentmill.operators.quality import validate_accounts
from contentmill.plans import catalog
from contentmill.sources.tables import scan_table
from contentmill.streaming.accounts import read_findings, start_account_validation


def test_stream_matches_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    requests = scan_table(spark, folder, "account_requests")
    landing = os.path.join(scratch, "landing")
    # The requests land as several files, so the stream sees several micro-batches and the
    # repeated copies can fall into different batches.
    requests.repartition(4, F.rand(seed=7)).write.parquet(landing)
    users = catalog.migration(spark, folder).user_rows
    out = os.path.join(scratch, "findings")
    query = start_account_validation(spark, landing, lambda: users, out,
                                     checkpoint=os.path.join(scratch, "ckpt"), max_files_per_batch=1)
    query.awaitTermination(600)
    assert query.exception() is None
    got = read_findings(spark, out)
    assert got.select("batch_id").distinct().count() > 1
    want = validate_accounts(requests, users, "UNICODE_CI_AI_RTRIM")
    assert sorted(tuple(r) for r in got.drop("batch_id").collect()) == sorted(tuple(r) for r in want.collect())


def test_rerun_of_a_batch_replaces_its_output(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    requests = scan_table(spark, folder, "account_requests")
    landing = os.path.join(scratch, "landing")
    requests.write.parquet(landing)
    users = catalog.migration(spark, folder).user_rows
    out = os.path.join(scratch, "findings")
    for run in range(2):
        # A new checkpoint makes the second run process the same files again as batch 0.
        q = start_account_validation(spark, landing, lambda: users, out,
                                     checkpoint=os.path.join(scratch, f"ckpt{run}"))
        q.awaitTermination(600)
    want = validate_accounts(requests, users, "UNICODE_CI_AI_RTRIM")
    got = read_findings(spark, out)
    assert got.count() == want.count()
    assert sorted(tuple(r) for r in got.drop("batch_id").collect()) == sorted(tuple(r) for r in want.collect())


def test_copy_in_a_later_batch_is_not_checked_again(spark, scratch):
    # Made-up requests for the test; request 1 arrives again in the second file, earlier in time.
    schema = ("request_id long, name string, email string, password string, "
              "password_confirmation string, submitted_at timestamp_ntz")
    first = [(1, None, "bad-address", "abc", "abd", datetime.datetime(2024, 5, 2, 9, 0)),
             (2, "Ok Name", "ok@example.com", "secret1", "secret1", datetime.datetime(2024, 5, 2, 9, 5))]
    second = [first[0], (3, "", "x@example.com", "secret1", "secret1", datetime.datetime(2024, 1, 1, 0, 0))]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    users = spark.createDataFrame([(1, "x@example.com")], "id long, email string")
    out = os.path.join(scratch, "findings")
    q = start_account_validation(spark, os.path.join(landing, "*"), lambda: users, out,
                                 checkpoint=os.path.join(scratch, "ckpt"))
    q.awaitTermination(600)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(landing, "b"))
    q = start_account_validation(spark, os.path.join(landing, "*"), lambda: users, out,
                                 checkpoint=os.path.join(scratch, "ckpt"))
    q.awaitTermination(600)
    got = sorted((r["request_id"], r["field"], r["rule"], r["batch_id"]) for r in read_findings(spark, out).collect())
    assert got == [(1, "email", "email", 0), (1, "name", "required", 0), (1, "password", "confirmed", 0),
                   (1, "password", "min", 0), (3, "email", "unique", 1), (3, "name", "required", 1)]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_registered_stream_job_matches_batch_job(spark, data_dir, snapshot):
    folder = os.path.join(data_dir, snapshot)
    got = catalog.validate_account_stream(spark, folder)
    want = catalog.validate_accounts(spark, folder)
    assert got.columns == want.columns
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
