"""What differs between two states of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longer texts are compared by their SHA-256, so that article bodies don't travel. Texts as long as a
# digest in hex count as long, so a text never equals another one's digest.
_LONG = 64


def _brief(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if not isinstance(df.schema[column].dataType, T.StringType):
        return c
    return F.when(F.octet_length(c) >= _LONG, F.sha2(c, 256)).otherwise(c)


def compare_rows(before: DataFrame, after: DataFrame, keys: list[str], carry=()) -> DataFrame:
    """One row per key of either state: the keys, ``carry`` columns (from ``after`` where it has the row),
    ``change`` ('added', 'removed', 'changed' or 'unchanged') and ``columns``, the names of the columns that
    differ in a changed row. NULL differs from every value. ``keys`` must be unique and not NULL.
    """
    others = [c for c in after.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(F.lit(True).alias("_here"), *[_brief(df, c).alias(c) for c in others])
        return df.select(*keys, values.alias(name), F.struct(F.lit(1), *[F.col(c) for c in carry]).alias(f"{name}_carry"))

    joined = side(before, "_old").join(side(after, "_new"), keys, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in others]))
    columns = F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), differing)
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size("_columns") > 0, "changed").otherwise("unchanged"))
    carried = F.coalesce("_new_carry", "_old_carry")
    return joined.withColumn("_columns", columns).select(
        *keys, *[carried[c].alias(c) for c in carry], change.alias("change"),
        F.when(F.size("_columns") > 0, F.col("_columns")).alias("columns"))


def compare_unkeyed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """For tables without a key: equal rows cancel out one for one. ``(key, change, rows)`` counts the
    others for each value of ``key`` as 'added' or 'removed'."""
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    left = signed.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    return left.groupBy(key, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")) \
        .agg(F.sum(F.abs("_n")).alias("rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
