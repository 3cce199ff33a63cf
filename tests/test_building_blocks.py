"""Unit checks of the reusable column functions, operators, readers and writers on small
frames built here, including nulls and repeated keys. All names, e-mails and payloads in
them are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.functions.columns import (conform_to_schema, default_if_null, filter_keys, map_columns,
                                           match_collated, restrict_columns, split_by_kind)
from contentmill.functions.payloads import decode_json, encode_json, extract_fields
from contentmill.operators.keys import order_for_load
from contentmill.operators.quality import check_bounds
from contentmill.operators.reshape import join_side_table
from contentmill.schemas import TARGETS
from contentmill.sources.sinks import append_rows, create_tables, full_refresh
from contentmill.sources.tables import scan_query


def test_map_columns_feeds_two_targets_from_one_source(spark):
    df = spark.createDataFrame([(1, "anna", dt.datetime(2016, 1, 2))], "ID long, login string, t timestamp_ntz")
    out = map_columns(df, {"wp_id": "ID", "name": "login", "created_at": "t", "updated_at": F.col("t")})
    assert out.columns == ["wp_id", "name", "created_at", "updated_at"]
    r = out.first()
    assert r["created_at"] == r["updated_at"] == dt.datetime(2016, 1, 2)


def test_split_by_kind_and_filter_keys(spark):
    df = spark.createDataFrame([(1, "post"), (2, "afisha"), (3, "Post"), (4, None)], "id long, kind string")
    parts = split_by_kind(df, "kind", ["post", "afisha"])
    assert [r["id"] for r in parts["post"].collect()] == [1]
    assert [r["id"] for r in parts["afisha"].collect()] == [2]
    meta = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "id long, k string")
    assert sorted(r["id"] for r in filter_keys(meta, "k", ["a", "c"]).collect()) == [1, 3]


def test_default_if_null(spark):
    df = spark.createDataFrame([(5,), (None,)], "k long")
    assert [r[0] for r in df.select(default_if_null("k", 1)).collect()] == [5, 1]


def test_conform_and_restrict(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("status", T.StringType())])
    df = spark.createDataFrame([("7", "x", "extra")], "id string, name string, other string")
    out = conform_to_schema(df, schema, {"status": "draft"})
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    assert tuple(out.first()) == (7, "x", "draft")
    users = spark.createDataFrame([(1, "a", "hash", "tok")], "id long, name string, password string, remember_token string")
    assert restrict_columns(users, hide=("password", "remember_token")).columns == ["id", "name"]
    assert restrict_columns(users, allow=["id", "password"], hide=("password",)).columns == ["id"]


def test_join_side_table_drops_and_multiplies(spark):
    venues = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "term_id long, name string")
    side = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "place_id long, payload string")
    out = sorted(tuple(r) for r in join_side_table(venues, side, "term_id", "place_id").collect())
    assert out == [(1, "A", "x"), (1, "A", "y"), (3, "C", "z")]


def test_order_for_load_puts_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, "c"), (1, "a")], "t long, s string")
    assert [tuple(r) for r in order_for_load(df, ["t"], ["s"]).collect()] == [(None, "z"), (1, "a"), (1, "c"), (2, "b")]


def test_match_collated_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("ADMIN@Example.com",), ("ádmin@example.com  ",), (" admin@example.com",), (None,)],
                               "e string")
    got = [r[0] for r in df.select(match_collated("e", ["admin@example.com"], "UNICODE_CI_AI_RTRIM")).collect()]
    assert got == [True, True, False, None]


def test_extract_fields_modes(spark):
    doc = json.dumps({"address": "", "phone": "0", "price": "5", "flag": False, "film": {"b": 1, "a": [1, 2]},
                      "zero": 0, "missing_value": None})
    df = spark.createDataFrame([(1, doc), (2, None)], "id long, doc string")
    text = extract_fields(df, "doc", {"address": "address", "price": "price", "flag": "flag", "film": "film",
                                      "none": "missing_value", "absent": "nope"})
    assert "doc" not in text.columns
    r = text.filter("id = 1").first()
    assert (r["address"], r["price"], r["flag"], r["film"], r["none"], r["absent"]) == ("", "5", "", "Array", None, None)
    assert all(v is None for k, v in text.filter("id = 2").first().asDict().items() if k != "id")
    empty = extract_fields(df, "doc", {"address": "address", "phone": "phone", "price": "price", "zero": "zero"},
                           mode="empty_text").filter("id = 1").first()
    assert (empty["address"], empty["phone"], empty["price"], empty["zero"]) == (None, None, "5", None)
    as_json = extract_fields(df, "doc", {"film": "film", "price": "price"}, mode="isset_json", drop=False) \
        .filter("id = 1").first()
    assert json.loads(as_json["film"]) == {"b": 1, "a": [1, 2]}
    assert as_json["film"].index('"b"') < as_json["film"].index('"a"')
    assert json.loads(as_json["price"]) == "5"


def test_encode_and_decode_json(spark):
    df = spark.createDataFrame([(["18:00", "a/b"], {"k": None})], "s array<string>, m map<string,string>")
    out = df.select(encode_json("s").alias("s"), encode_json("m").alias("m"),
                    encode_json("s", escape_slashes=True).alias("e")).first()
    assert out["s"] == '["18:00","a/b"]' and out["m"] == '{"k":null}' and out["e"] == '["18:00","a\\/b"]'
    back = decode_json(spark.createDataFrame([(out["s"], '{"x": 1}')], "s string, v string"),
                       {"s": "array<string>", "v": None})
    r = back.first()
    assert r["s"] == ["18:00", "a/b"]
    assert json.loads(r["v"].toJson()) == {"x": 1}


def test_scan_query_over_snapshot_views(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{folder}/wp_posts.parquet").createOrReplaceTempView("wp_posts")
    got = scan_query(spark, folder, "SELECT post_type, COUNT(*) AS n FROM wp_posts GROUP BY post_type")
    want = spark.read.parquet(f"{folder}/wp_posts.parquet").groupBy("post_type").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_full_refresh_then_append(spark, scratch):
    path = os.path.join(scratch, "tags")
    full_refresh(spark.createDataFrame([(1, "a")], "id long, name string"), path)
    full_refresh(spark.createDataFrame([(2, "b")], "id long, name string"), path)
    append_rows(spark.createDataFrame([("c", 3)], "name string, id long"), path, columns=["id", "name"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(2, "b"), (3, "c")]


def test_check_bounds_reports_long_text_wide_integers_and_old_timestamps(spark):
    spec = TARGETS["users"]
    row = (1, 2 ** 40, "n", "e@example.com", "h", "t" * 101, dt.datetime(1900, 1, 1), None)
    ok = (2, 5, "m", "f@example.com", "h", None, dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 1))
    df = spark.createDataFrame([row, ok], spec.schema)
    got = sorted((r["row_key"], r["column"], r["rule"]) for r in check_bounds(df, spec).collect())
    assert got == [(1, "created_at", "timestamp"), (1, "remember_token", "length"), (1, "wp_id", "range")]


def test_create_tables_declares_and_replaces_targets(spark, scratch):
    db = "targets_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{os.path.join(scratch, 'db')}'")
    try:
        names = create_tables(spark, database=db)
        assert sorted(names) == sorted(TARGETS)
        for n in names:
            cols = [(f.name, f.dataType) for f in spark.table(f"{db}.{n}").schema.fields]
            assert cols == [(f.name, f.dataType) for f in TARGETS[n].schema.fields]
        spark.createDataFrame([(1, 1, 1)], TARGETS["tag_post"].schema).write.insertInto(f"{db}.tag_post")
        create_tables(spark, replace=True, database=db)
        assert spark.table(f"{db}.tag_post").count() == 0
    finally:
        spark.sql(f"DROP DATABASE {db} CASCADE")
