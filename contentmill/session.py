"""Session helpers: a tuned builder for command-line runs and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "contentmill", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the migration jobs.

    Adaptive execution stays on so that small dimension sides become broadcast joins only
    after their real size is measured, and hot join keys are split by the skew-join rule.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def at_once(spark: SparkSession, steps: Iterable[Callable[[], object]]) -> list:
    """Run steps that start Spark jobs of their own side by side, so that short jobs share the cores.
    Returns their results in order; the first error is raised once the steps under way have ended, and no
    further ones are started."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        try:
            return [s.result() for s in started]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it from the session when needed.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``. Only a
    local-mode session without that setting (as in tests) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="contentmill-checkpoint-"))
    else:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder, for staged writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
