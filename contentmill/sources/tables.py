"""Reading source tables: Parquet snapshots or a JDBC database, always with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.schemas import MIGRATION_SOURCES, SOURCE_SCHEMAS


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of a source database.

    ``partition_column``/``bounds``/``num_partitions`` split a large table into parallel range
    reads; without them a table is read by a single task.
    """

    url: str
    properties: dict
    partition_column: str | None = None
    bounds: tuple[int, int] | None = None
    num_partitions: int | None = None


def scan_table(spark: SparkSession, source, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table with a declared schema.

    ``source`` is a folder holding ``<table>.parquet`` or a :class:`JdbcSource`. Only the
    declared columns are read, cast to their declared types, so later column pruning and
    filter pushdown reach the scan.
    """
    schema = schema or SOURCE_SCHEMAS[table]
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", table)
        for k, v in source.properties.items():
            reader = reader.option(k, v)
        if source.partition_column and source.bounds and source.num_partitions:
            reader = (reader.option("partitionColumn", source.partition_column)
                      .option("lowerBound", source.bounds[0]).option("upperBound", source.bounds[1])
                      .option("numPartitions", source.num_partitions))
        raw = reader.load()
        return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{str(source).rstrip('/')}/{table}.parquet")


def scan_query(spark: SparkSession, source, sql: str) -> DataFrame:
    """Read the result of a SELECT: pushed to the database for JDBC, run by Spark for a folder of
    ``<table>.parquet`` snapshots. The result stays distributed.

    For a folder the query runs in a session of its own, whose only views are the folder's source
    tables, so several snapshots can be queried side by side.
    """
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("query", sql)
        for k, v in source.properties.items():
            reader = reader.option(k, v)
        return reader.load()
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for table in SOURCE_SCHEMAS:
        try:
            scan_table(session, source, table).createOrReplaceTempView(table)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return session.sql(sql)


def load_sources(spark: SparkSession, source, tables=MIGRATION_SOURCES) -> dict[str, DataFrame]:
    """Read the named source tables into a dict of DataFrames."""
    return {t: scan_table(spark, source, t) for t in tables}
