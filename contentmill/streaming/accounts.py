"""Sign-up validation as a stream: request files are checked as they land.

Requests are read from a folder of Parquet files with ``readStream`` and every micro-batch is
checked with the same rules as the batch job
(:func:`contentmill.operators.quality.validate_accounts`) against the current accounts.

A request may arrive more than once, in any time order, so copies are not dropped with an
event-time watermark (which would discard late requests). Instead every batch records the
request ids it checked in ``<out>/_seen/batch_id=<n>``, and a later batch skips ids that an
earlier batch already recorded. That record lives in files, not in streaming state, so it
grows only as a key column on storage.

Each micro-batch writes its findings to its own folder ``<out>/batch_id=<n>`` with overwrite
and reads only the records of earlier batches, so a batch that is run again after a failure
replaces its own output and gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contentmill.config import EMAIL_COLLATION
from contentmill.operators.quality import validate_accounts
from contentmill.schemas import SOURCE_SCHEMAS
from contentmill.session import scratch_path


def request_stream(spark: SparkSession, folder: str, max_files_per_batch: int | None = None,
                   file_pattern: str | None = None) -> DataFrame:
    """Sign-up requests arriving as Parquet files in ``folder``; with ``file_pattern`` only
    files whose names match it are read."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["account_requests"])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(folder)


def _seen_before(spark: SparkSession, seen_root: str, batch_id: int) -> DataFrame | None:
    try:
        seen = spark.read.parquet(seen_root)
    except AnalysisException:
        return None
    return seen.filter(F.col("batch_id") < batch_id).select("request_id")


def new_requests(batch: DataFrame, out_folder: str, batch_id: int) -> DataFrame:
    """One row per request id of ``batch`` that no earlier batch has checked.

    The record of checked ids grows with every batch, so it is first narrowed to the ids of
    this batch with a semi-join whose small side (the batch's ids) can be broadcast; only that
    narrowed set meets the batch in the anti-join, and the whole record is never shuffled.
    """
    fresh = batch.dropDuplicates(["request_id"])
    seen = _seen_before(batch.sparkSession, f"{out_folder.rstrip('/')}/_seen", batch_id)
    if seen is None:
        return fresh
    seen_here = seen.join(fresh.select("request_id"), "request_id", "left_semi").distinct()
    return fresh.join(seen_here, "request_id", "left_anti")


def check_batch(batch: DataFrame, batch_id: int, users: DataFrame, out_folder: str,
                collation: str = EMAIL_COLLATION) -> None:
    """Check the new requests of one micro-batch and record them as seen."""
    root = out_folder.rstrip("/")
    fresh = new_requests(batch, root, batch_id)
    validate_accounts(fresh, users, collation) \
        .write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    fresh.select("request_id").write.mode("overwrite").parquet(f"{root}/_seen/batch_id={batch_id}")


def start_account_validation(spark: SparkSession, requests_folder: str,
                             users: Callable[[], DataFrame], out_folder: str,
                             checkpoint: str | None = None, collation: str = EMAIL_COLLATION,
                             available_now: bool = True, max_files_per_batch: int | None = None,
                             file_pattern: str | None = None) -> StreamingQuery:
    """Start validating requests as they arrive; returns the running query.

    ``users`` returns the current accounts (columns ``email``...) and is called once per
    micro-batch, so accounts created meanwhile are seen. Findings go to
    ``out_folder/batch_id=<n>`` as ``(request_id, field, rule)``. ``checkpoint`` must be on
    shared storage on a cluster; by default it is a new folder under the session's
    checkpoint folder. With ``available_now`` the query processes what is present and stops.
    ``file_pattern`` limits the files read to names that match it.
    """
    requests = request_stream(spark, requests_folder, max_files_per_batch, file_pattern)
    writer = (requests.writeStream
              .foreachBatch(lambda batch, batch_id: check_batch(batch, batch_id, users(), out_folder,
                                                                collation))
              .option("checkpointLocation", checkpoint or scratch_path(spark, "account-validation")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_findings(spark: SparkSession, out_folder: str) -> DataFrame:
    """All findings written so far, with the micro-batch that produced them."""
    return spark.read.parquet(out_folder).select("request_id", "field", "rule", "batch_id")
