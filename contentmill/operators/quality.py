"""Data-quality checks: the rules a constrained database enforces on insert, as Spark jobs.

Row rules return violations ``(table, row_key, column, rule)``; all rules of one table are
evaluated in one pass that emits an array of broken rules per row and explodes it, so a
table is scanned once however many columns are checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.schemas import STATUS_DOMAIN, TEXT_BYTES, TIMESTAMP_RANGE, TableSpec

VIOLATION_COLUMNS = ["table", "row_key", "column", "rule"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def explode_rules(df: DataFrame, table: str, checks: list[tuple[str, str, Column]],
                   key: str = "id") -> DataFrame:
    """``checks`` = (column, rule, broken?) evaluated per row; one output row per broken rule."""
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], "table string, row_key bigint, column string, rule string")
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"))) for c, r, cond in checks]))
    rows = df.select(F.col(key).alias("row_key"), F.explode(broken).alias("v"))
    return rows.select(F.lit(table).alias("table"), "row_key", F.col("v.column").alias("column"),
                       F.col("v.rule").alias("rule"))


def check_required(df: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """NULLs in required columns (empty strings are not NULL)."""
    return explode_rules(df, spec.name, [(c, "required", F.col(c).isNull()) for c in spec.required], key)


def check_domain(df: DataFrame, table: str, column: str = "status", values=STATUS_DOMAIN,
                 key: str = "id") -> DataFrame:
    """Values outside an allowed set (case-sensitive; NULL also violates)."""
    bad = df.filter(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))
    return bad.select(F.lit(table).alias("table"), F.col(key).alias("row_key"),
                      F.lit(column).alias("column"), F.lit("domain").alias("rule"),
                      F.col(column).alias("value"))


def bound_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    checks = []
    for c, limit in spec.char_limits().items():
        checks.append((c, "length", F.char_length(F.col(c)) > limit))
    for c in spec.text_columns:
        checks.append((c, "length", F.octet_length(F.col(c)) > TEXT_BYTES))
    for c, (lo, hi) in spec.int_ranges().items():
        checks.append((c, "range", (F.col(c) < lo) | (F.col(c) > hi)))
    lo_ts, hi_ts = (F.lit(v).cast("timestamp_ntz") for v in TIMESTAMP_RANGE)
    for c in spec.timestamp_columns():
        checks.append((c, "timestamp", (F.col(c) < lo_ts) | (F.col(c) > hi_ts)))
    return checks


def check_bounds(df: DataFrame, spec: TableSpec, key: str = "id") -> DataFrame:
    """Over-long text (characters, or UTF-8 bytes for TEXT columns), integers outside their
    32-bit range and timestamps outside the TIMESTAMP range."""
    return explode_rules(df, spec.name, bound_checks(spec), key)


def check_unique(df: DataFrame, column: str, collation: str | None = None, key: str = "id") -> DataFrame:
    """Rows whose value collides with another row's (optionally under a collation).

    Values are counted with a map-side partial aggregate, so a value shared by a third of
    the rows is combined before the shuffle; only colliding values are joined back.
    NULLs are not compared.
    """
    k = F.collate(F.col(column), collation) if collation else F.col(column)
    rows = df.filter(F.col(column).isNotNull()).withColumn("_uk", k)
    groups = rows.groupBy("_uk").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return rows.join(groups, "_uk", "inner").select(F.col(key).alias("row_key"), F.col(column),
                                                    "group_size")


def check_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str = "id",
                     table: str = "", key: str = "id") -> DataFrame:
    """Child rows whose reference has no parent row."""
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    bad = child.filter(F.col(column).isNotNull()).join(p, F.col(column) == F.col("_pk"), "left_anti")
    return bad.select(F.lit(table).alias("table"), F.col(key).alias("row_key"),
                      F.lit(column).alias("column"), F.lit("reference").alias("rule"))


def cascade_delete(tables: dict[str, DataFrame], table: str, keys: DataFrame,
                   links: dict[str, str], key: str = "id") -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove rows of ``table`` whose ``key`` is in ``keys`` and every row of the link tables
    (``{link table: referencing column}``) that points at them.

    Returns the remaining tables (ids unchanged) and ``(table, id)`` of every removed row.
    """
    doomed = keys.select(F.col(key).alias("_del")).distinct()
    remaining = dict(tables)
    removed = [tables[table].join(doomed, F.col(key) == F.col("_del"), "left_semi")
               .select(F.lit(table).alias("table"), F.col(key).alias("id"))]
    remaining[table] = tables[table].join(doomed, F.col(key) == F.col("_del"), "left_anti")
    for link, col in links.items():
        hit = F.col(col) == F.col("_del")
        removed.append(tables[link].join(doomed, hit, "left_semi")
                       .select(F.lit(link).alias("table"), F.col("id").alias("id")))
        remaining[link] = tables[link].join(doomed, hit, "left_anti")
    return remaining, _union(removed)


# Sign-up rules of the account form.
NAME_MAX = 255
EMAIL_MAX = 255
PASSWORD_MIN = 6
# Well-formed address: no white space, one '@', 1-64 characters before it, and a domain of
# non-empty labels with at least one dot.
EMAIL_PATTERN = r"(?U)^[^\s@]{1,64}@[^\s@.]+(\.[^\s@.]+)+\z"


def validate_accounts(requests: DataFrame, users: DataFrame, collation: str) -> DataFrame:
    """Check sign-up requests against the form rules and the existing accounts.

    Identical repeated requests count once; requests are not compared with each other. One
    row per failed ``(request_id, field, rule)``.
    """
    req = requests.dropDuplicates()

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    existing = users.filter(F.col("email").isNotNull()) \
        .select(F.collate(F.col("email"), collation).alias("_taken")).distinct()
    marked = req.join(existing, F.collate(F.col("email"), collation) == F.col("_taken"), "left") \
        .withColumn("_used", F.col("_taken").isNotNull()).drop("_taken")
    checks = [
        ("name", "required", blank("name")),
        ("name", "max", ~blank("name") & (F.char_length("name") > NAME_MAX)),
        ("email", "required", blank("email")),
        ("email", "email", ~blank("email") & ~F.col("email").rlike(EMAIL_PATTERN)),
        ("email", "max", ~blank("email") & (F.char_length("email") > EMAIL_MAX)),
        ("email", "unique", ~blank("email") & F.col("_used")),
        ("password", "required", blank("password")),
        ("password", "min", ~blank("password") & (F.char_length("password") < PASSWORD_MIN)),
        ("password", "confirmed", ~blank("password") &
         ~F.coalesce(F.col("password") == F.col("password_confirmation"), F.lit(False))),
    ]
    out = explode_rules(marked, "account_requests", checks, key="request_id")
    return out.select(F.col("row_key").alias("request_id"), F.col("column").alias("field"),
                      "rule").distinct()
