"""Relational databases on both ends: reading source tables in parallel ranges, and
reloading the nine targets into a database that enforces its keys.

The database is Derby running inside the test's own JVM (an in-memory database, no server);
its tables are declared here from the target specs with primary and foreign keys, the way the
owners of a real target database would have created them.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.config import MigrationConfig
from contentmill.plans import convert
from contentmill.schemas import TARGETS
from contentmill.sources.sinks import (JdbcTarget, load_order, published_paths, reload_jdbc_targets,
                                       reload_published_to_jdbc, run_statements)
from contentmill.sources.tables import JdbcSource, scan_query, scan_table

from golden import BASE, frames

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _sql_type(t: T.DataType) -> str:
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.BooleanType):
        return "BOOLEAN"
    if isinstance(t, T.DateType):
        return "DATE"
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    # Spark's Derby dialect binds text as CLOB, so text columns are declared as CLOB here.
    return "CLOB"


def _ddl(name: str) -> str:
    spec = TARGETS[name]
    cols = [f'"{f.name}" {_sql_type(f.dataType)}' + ("" if f.name in spec.nullable else " NOT NULL")
            for f in spec.schema.fields]
    cols.append('PRIMARY KEY ("id")')
    cols += [f'FOREIGN KEY ("{c}") REFERENCES {parent} ("id")' for c, parent in spec.references]
    return f"CREATE TABLE {name} ({', '.join(cols)})"


@pytest.fixture()
def target(spark):
    t = JdbcTarget(url=f"jdbc:derby:memory:targets-{uuid.uuid4().hex[:8]};create=true",
                   properties={"driver": DERBY}, batch_size=100, max_connections=2)
    run_statements(spark, t, [_ddl(n) for n in load_order(TARGETS)])
    return t


def _read(spark, target, table):
    return spark.read.format("jdbc").option("url", target.url).option("dbtable", table) \
        .option("driver", DERBY).load()


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_load_order_puts_parents_before_links():
    order = load_order(TARGETS)
    assert sorted(order) == sorted(TARGETS)
    for name, spec in TARGETS.items():
        for _, parent in spec.references:
            assert order.index(parent) < order.index(name)


def test_reload_twice_keeps_keys_and_rows(spark, scratch, target):
    cfg = MigrationConfig(uploads_base_url=BASE, cost=4)
    run = convert.convert_all(spark, frames(spark), scratch, cfg)
    assert run.published
    paths = published_paths(spark, scratch)
    for _ in range(2):
        # The second pass must clear links before their parents or the keys refuse it.
        summary = reload_published_to_jdbc(spark, scratch, target)
        counts = {r["table"]: r["rows"] for r in summary.collect()}
        assert counts == {r["table"]: r["rows"] for r in run.summary.collect()}
    for name in TARGETS:
        want = spark.read.parquet(paths[name])
        got = _read(spark, target, name)
        columns = [c for c in TARGETS[name].columns if c != "password"]
        assert _rows(got, columns) == _rows(want, columns)


def test_refused_reload_keeps_the_old_rows(spark, scratch, target):
    cfg = MigrationConfig(uploads_base_url=BASE, cost=4)
    convert.convert_all(spark, frames(spark), scratch, cfg)
    paths = published_paths(spark, scratch)
    tables = {n: spark.read.parquet(paths[n]) for n in ("posts", "tags", "tag_post")}
    reload_jdbc_targets(spark, {**tables, "users": spark.read.parquet(paths["users"])}, target)
    before = {n: _rows(_read(spark, target, n), ["id"]) for n in tables}
    assert all(before.values())
    dangling = spark.createDataFrame([(99, 123456, 1)], "id long, post_id long, tag_id long")
    tables["tag_post"] = tables["tag_post"].unionByName(dangling)
    with pytest.raises(Exception):
        reload_jdbc_targets(spark, tables, target)
    broken = tables["posts"].withColumn("title", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception):
        reload_jdbc_targets(spark, {"tags": tables["tags"].limit(0), "posts": broken}, target)
    assert {n: _rows(_read(spark, target, n), ["id"]) for n in before} == before
    left = _read(spark, target, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert {r["TABLENAME"].lower() for r in left.select("TABLENAME").collect()} == set(TARGETS)


def test_source_tables_read_from_a_database_in_parallel_ranges(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    url = f"jdbc:derby:memory:source-{uuid.uuid4().hex[:8]};create=true"
    want = scan_table(spark, folder, "wp_users")
    want.write.format("jdbc").option("url", url).option("dbtable", "wp_users").option("driver", DERBY).save()
    lo, hi = want.agg(F.min("ID"), F.max("ID")).first()
    source = JdbcSource(url=url, properties={"driver": DERBY}, partition_column="ID", bounds=(lo, hi),
                        num_partitions=3)
    got = scan_table(spark, source, "wp_users")
    assert got.rdd.getNumPartitions() == 3
    assert got.schema == want.schema
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    counted = scan_query(spark, source, 'SELECT COUNT(*) AS n FROM wp_users WHERE "ID" > 0').first()[0]
    assert counted == want.filter("ID > 0").count()
