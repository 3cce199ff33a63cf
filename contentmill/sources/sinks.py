"""Writing targets.

Parquet targets are published as a set: every run writes its tables into a new run folder,
and only after all of them are written (and validated) does a small manifest naming that
run appear. Readers follow the newest manifest, so a failed or interrupted run never
replaces the previous tables, and all targets switch together.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentmill.functions.columns import conform_to_schema
from contentmill.schemas import TARGETS, TableSpec
from contentmill.session import at_once


def create_tables(spark: SparkSession, specs: dict[str, TableSpec] | None = None,
                  replace: bool = False, database: str | None = None) -> list[str]:
    """Create the declared target tables in the session catalog; with ``replace`` the links
    are dropped before their parents and all tables are created anew."""
    specs = specs or TARGETS
    names = list(specs)
    prefix = f"{database}." if database else ""
    if replace:
        links = [n for n in names if specs[n].references]
        for n in links + [n for n in names if n not in links]:
            spark.sql(f"DROP TABLE IF EXISTS {prefix}{n}")
    for n in names:
        if not spark.catalog.tableExists(f"{prefix}{n}"):
            spark.catalog.createTable(f"{prefix}{n}", schema=specs[n].schema, source="parquet")
    return names


def full_refresh(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the data at ``path`` with ``df`` (the empty-then-load of a reload)."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Append rows, matching columns by name to the target's column list."""
    if columns is not None:
        df = df.select(*[F.col(c) for c in columns])
    df.write.mode("append").format(fmt).save(path)
    return path


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The target's columns in order, taken by name and cast to the declared types; omitted ones get
    their declared default, or NULL."""
    return conform_to_schema(df, spec.schema, spec.defaults)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def stage_tables(tables: dict[str, DataFrame], root: str, run_id: str) -> dict[str, str]:
    """Write each table under ``root/runs/<run_id>/<table>``; nothing is published yet. Targets get
    their declared columns and types. The tables are written side by side."""
    paths = {name: f"{root.rstrip('/')}/runs/{run_id}/{name}" for name in tables}

    def write(name: str) -> None:
        df = tables[name]
        (conform(df, TARGETS[name]) if name in TARGETS else df).write.mode("errorifexists").parquet(paths[name])

    if tables:
        at_once(next(iter(tables.values())).sparkSession, [partial(write, name) for name in tables])
    return paths


MANIFEST = "run_id string, committed_at string, table string, path string, appended boolean"


def publish(spark: SparkSession, root: str, run_id: str, tables: dict[str, str],
            append: bool = False) -> None:
    """Make a staged run current by writing its manifest (one small committed file). Its tables
    replace the published ones, or with ``append`` add their rows to them."""
    committed = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    rows = [(run_id, committed, name, path, append) for name, path in tables.items()]
    (spark.createDataFrame(rows, MANIFEST)
     .coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/manifests/{run_id}"))


def published_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Paths that make up each published table under ``root`` (empty if none): that of the newest
    run that replaced the table, and those of later runs that added rows to it."""
    try:
        m = spark.read.schema(MANIFEST).json(f"{root.rstrip('/')}/manifests/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    parts: dict[str, list[str]] = {}
    # One row per run and table.
    for r in m.orderBy("committed_at", "run_id").collect():
        parts[r["table"]] = [*parts.get(r["table"], []), r["path"]] if r["appended"] else [r["path"]]
    return parts


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest path of each published table under ``root`` (empty if none).

    Tables missing from the newest manifest (a group published alone) are taken from the
    newest earlier manifest that has them.
    """
    return {name: paths[-1] for name, paths in published_parts(spark, root).items()}


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    parts = published_parts(spark, root)
    if table not in parts:
        raise FileNotFoundError(f"no published '{table}' under {root}")
    return spark.read.parquet(*parts[table])


# ---------------------------------------------------------------- catalog tables

def _declaration(spec: TableSpec) -> str:
    def literal(value) -> str:
        return f"'{value}'" if isinstance(value, str) else str(value)

    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" +
                     (f" DEFAULT {literal(spec.defaults[f.name])}" if f.name in spec.defaults else "")
                     for f in spec.schema.fields)


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                    buckets: int | None = None) -> None:
    """Load targets into catalog tables of their names, in place of earlier ones.

    The tables declare columns, types and defaults. Rows are bucketed and sorted: links by the first
    table they point at, others by their key, so joins along that link need no shuffle. All tables
    are loaded beside the old ones before any of them is replaced.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, df in tables.items():
        spec, new = TARGETS[name], f"`{database}`.`{name}__new`"
        key = spec.references[0][0] if spec.references else "id"
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        spark.sql(f"CREATE TABLE {new} ({_declaration(spec)}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS")
        conform(df, spec).repartition(buckets, key).write.insertInto(new)
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"ALTER TABLE `{database}`.`{name}__new` RENAME TO `{database}`.`{name}`")


def append_to_catalog(df: DataFrame, database: str, table: str) -> None:
    """Add rows to a target's catalog table; columns are matched by name, and omitted ones get
    their declared default, or NULL."""
    conform(df, TARGETS[table]).write.insertInto(f"`{database}`.`{table}`")


# ---------------------------------------------------------------- relational targets

@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings of a relational target database whose tables (with their keys and
    foreign keys) already exist.

    Every write task holds one connection, so ``max_connections`` caps the parallel inserts
    the database sees; ``batch_size`` rows go in one round trip.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    max_connections: int = 8
    isolation_level: str = "READ_COMMITTED"


def load_order(specs: dict[str, TableSpec], names=None) -> list[str]:
    """Table names with every table after the tables its foreign keys point at."""
    names = list(specs if names is None else names)
    done: list[str] = []

    def visit(name: str, path: tuple[str, ...]) -> None:
        if name in done:
            return
        if name in path:
            raise ValueError(f"foreign keys form a cycle through {name}")
        for _, parent in specs[name].references:
            if parent in names:
                visit(parent, path + (name,))
        done.append(name)

    for n in names:
        visit(n, ())
    return done


def run_statements(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run a few statements on the target over one connection, committed together; for
    clearing tables, not for moving rows."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def write_jdbc(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Append ``df`` to an existing table with batched inserts from the write tasks."""
    (df.write.format("jdbc").mode("append")
     .options(**{k: str(v) for k, v in target.properties.items()})
     .option("url", target.url).option("dbtable", table)
     .option("batchsize", str(target.batch_size))
     .option("numPartitions", str(target.max_connections))
     .option("isolationLevel", target.isolation_level)
     .save())


def reload_jdbc_targets(spark: SparkSession, tables: dict[str, DataFrame], target: JdbcTarget,
                        specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """Replace the rows of the named target tables by ``tables``.

    Each frame is conformed to its table's declared columns and types and loaded beside it first.
    One transaction then deletes the old rows, links before the parents they point at, and moves
    the new ones in, parents before links. If loading fails or a foreign key refuses a row, all
    targets keep their old rows. Returns ``(table, rows)`` in load order.
    """
    specs = specs or TARGETS
    order = load_order(specs, list(tables))
    quote = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url).quoteIdentifier
    suffix = uuid.uuid4().hex[:8]
    frames = {n: conform(tables[n], specs[n]) for n in order}
    beside: dict[str, str] = {}
    try:
        for n in order:
            write_jdbc(frames[n].limit(0), target, f"{n}_{suffix}")  # creates the table
            beside[n] = f"{n}_{suffix}"
            write_jdbc(frames[n], target, beside[n])
        columns = {n: ", ".join(quote(c) for c in frames[n].columns) for n in order}
        run_statements(spark, target, [f"DELETE FROM {n}" for n in reversed(order)] + [
            f"INSERT INTO {n} ({columns[n]}) SELECT {columns[n]} FROM {beside[n]}" for n in order])
    finally:
        if beside:
            run_statements(spark, target, [f"DROP TABLE {t}" for t in beside.values()])
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n, df in frames.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reload_published_to_jdbc(spark: SparkSession, root: str, target: JdbcTarget,
                             names=None) -> DataFrame:
    """Load the newest published run under ``root`` into the relational target."""
    parts = published_parts(spark, root)
    names = [n for n in (names or TARGETS) if n in parts]
    return reload_jdbc_targets(spark, {n: spark.read.parquet(*parts[n]) for n in names}, target)
