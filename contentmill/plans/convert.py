"""Whole runs: build targets, stage them, validate, and publish all together or none.

A run writes every target (and the reject tables of corrupt payloads) into its own new run
folder, reads the written tables back (which also cuts the lineage), checks them, and only
then writes the manifest that makes them current. A failure at any point leaves the
previously published tables as they were, and a rerun gives the same rows apart from
password salts.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.operators.quality import (explode_rules, bound_checks, check_references,
                                           check_unique)
from contentmill.plans.migration import Migration
from contentmill.schemas import STATUS_DOMAIN, TARGET_ORDER, TARGETS
from contentmill.sources.sinks import new_run_id, publish, read_published, stage_tables

GROUPS = {"users": ("users",),
          "posts": ("posts", "tags", "tag_post", "categories", "category_post"),
          "events": ("event_types", "event_places", "events")}

SUMMARY_SCHEMA = "table string, rows bigint, violations bigint"


class RunBlocked(RuntimeError):
    """Raised after reporting when a run may not publish; ``result`` has its summary."""

    def __init__(self, result: RunResult) -> None:
        super().__init__(f"run {result.run_id} not published: {result.reason}")
        self.result = result


def row_violations(df: DataFrame, name: str) -> DataFrame:
    """Required, bounds and status-domain violations of one target, in one pass."""
    spec = TARGETS[name]
    checks = [(c, "required", F.col(c).isNull()) for c in spec.required]
    checks += bound_checks(spec)
    if spec.has_status:
        checks.append(("status", "domain", ~F.coalesce(F.col("status").isin(list(STATUS_DOMAIN)),
                                                       F.lit(False))))
    return explode_rules(df, name, checks)


def target_violations(tables: dict[str, DataFrame], email_collation: str) -> DataFrame:
    """Every violation ``(table, row_key, column, rule)`` of the given targets."""
    parts = [row_violations(df, name) for name, df in tables.items()]
    if "users" in tables:
        parts.append(check_unique(tables["users"], "email", email_collation).select(
            F.lit("users").alias("table"), "row_key", F.lit("email").alias("column"),
            F.lit("unique").alias("rule")))
    for name, df in tables.items():
        for column, parent in TARGETS[name].references:
            if parent in tables:
                parts.append(check_references(df, column, tables[parent], table=name))
    return reduce(lambda a, b: a.unionByName(b), parts)


def quality_report(violations: DataFrame) -> DataFrame:
    """Violations counted per ``(table, column, rule)``; no rows when the run is clean."""
    return violations.groupBy("table", "column", "rule").agg(F.count(F.lit(1)).alias("violations"))


@dataclass
class RunResult:
    run_id: str
    root: str
    summary: DataFrame
    published: bool
    reason: str | None
    paths: dict[str, str]


def run_groups(spark: SparkSession, src: dict[str, DataFrame], root: str,
               cfg: MigrationConfig | None = None, groups=("users", "posts", "events"),
               stored_users: DataFrame | None = None, raise_on_block: bool = True) -> RunResult:
    """Run migration groups into ``root`` and publish them if nothing blocks.

    Targets are always built with corrupt payloads set aside, so the summary does not depend
    on ``on_error``; ``on_error="fail"`` and ``allow_violations=False`` only decide whether
    the run publishes. A run that may not publish raises ``RunBlocked`` unless
    ``raise_on_block`` is off. Without the users group, ``stored_users`` (or the users table already
    published under ``root``) supplies the author keys.
    """
    cfg = cfg or MigrationConfig()
    if "users" not in groups and stored_users is None:
        stored_users = read_published(spark, root, "users")
    m = Migration(src, dataclasses.replace(cfg, on_error="reject"), stored_users=stored_users)
    names = [t for t in TARGET_ORDER if any(t in GROUPS[g] for g in groups)]
    built = m.targets(groups)
    staged = {n: built[n] for n in names}
    if "events" in groups:
        staged["venue_payload_rejects"] = m.venue_rejects
        staged["event_payload_rejects"] = m.listing_rejects
    run_id = new_run_id()
    paths = stage_tables(staged, root, run_id)
    written = {n: spark.read.parquet(p) for n, p in paths.items()}
    targets = {n: written[n] for n in names}

    per_table = quality_report(target_violations(targets, cfg.email_collation)) \
        .groupBy("table").agg(F.sum("violations").alias("violations"))
    counts = reduce(lambda a, b: a.unionByName(b),
                    [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
                     for n, df in targets.items()])
    summary_rows = counts.join(per_table, "table", "left") \
        .select("table", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")) \
        .collect()  # one row per target table
    rejects = sum(written[n].count() for n in ("venue_payload_rejects", "event_payload_rejects")
                  if n in written)
    violations = sum(r["violations"] for r in summary_rows)
    reason = None
    if cfg.on_error == "fail" and rejects:
        reason = f"{rejects} corrupt payload rows"
    elif not cfg.allow_violations and violations:
        reason = f"{violations} rule violations"
    if reason is None:
        publish(spark, root, run_id, paths)
    order = {n: i for i, n in enumerate(TARGET_ORDER)}
    summary = spark.createDataFrame(sorted(((r["table"], r["rows"], r["violations"]) for r in summary_rows),
                                           key=lambda r: order[r[0]]), SUMMARY_SCHEMA)
    result = RunResult(run_id, root, summary, reason is None, reason, paths)
    if raise_on_block and reason is not None:
        raise RunBlocked(result)
    return result


def convert_all(spark, src, root, cfg=None, **kw) -> RunResult:
    """Users, then the posts group, then the events group, published together."""
    return run_groups(spark, src, root, cfg, ("users", "posts", "events"), **kw)


def convert_users(spark, src, root, cfg=None, **kw) -> RunResult:
    return run_groups(spark, src, root, cfg, ("users",), **kw)


def convert_posts(spark, src, root, cfg=None, **kw) -> RunResult:
    return run_groups(spark, src, root, cfg, ("posts",), **kw)


def convert_events(spark, src, root, cfg=None, **kw) -> RunResult:
    return run_groups(spark, src, root, cfg, ("events",), **kw)
