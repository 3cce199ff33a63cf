"""Serialized payloads: decoding to JSON (one Arrow-batched UDF) and reading JSON fields.

Decoding is the only step that needs Python: the text format is length-prefixed and nested,
which no regular expression can read. Everything after it -- lifting fields, PHP's
``empty``/``isset`` tests, adding a key to an object, reading JSON back -- runs as JVM
expressions over Spark's VARIANT type.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.functions import phpserial

# Workers may not have this package on their path: ship the decoder inside the UDF.
cloudpickle.register_pickle_by_value(phpserial)

DECODED_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("json", T.StringType()),
                             T.StructField("error", T.StringType())])


def _make_decoder():
    decode = phpserial.decode_to_json

    @F.pandas_udf(DECODED_TYPE)
    def decode_serialized(values: pd.Series) -> pd.DataFrame:
        rows = [decode(v if isinstance(v, str) else None) for v in values]
        return pd.DataFrame(rows, columns=["ok", "json", "error"])

    return decode_serialized


_decoder = _make_decoder()


def decode_serialized(c) -> Column:
    """Struct ``(ok, json, error)`` for a column of PHP-serialized text."""
    return _decoder(F.col(c) if isinstance(c, str) else c)


def decode_serialized_column(df: DataFrame, column: str, out: str = "doc",
                             on_error: str = "fail") -> DataFrame:
    """Add ``out`` (JSON text), ``out_ok`` and ``out_error`` decoded from ``column``.

    With ``on_error="fail"`` a corrupt value fails the job when the row is evaluated; with
    ``"reject"`` the caller routes rows with ``out_ok = false`` to a reject table.
    """
    dec = "_decoded_" + out
    df = df.withColumn(dec, decode_serialized(column))
    ok = F.col(f"{dec}.ok")
    doc = F.col(f"{dec}.json")
    if on_error == "fail":
        doc = F.when(~ok, F.raise_error(F.concat(F.lit(f"corrupt serialized value in {column}: "),
                                                   F.col(f"{dec}.error")))).otherwise(doc)
    return (df.withColumn(out, doc).withColumn(f"{out}_ok", ok)
            .withColumn(f"{out}_error", F.col(f"{dec}.error")).drop(dec))


def _path(key: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key):
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def as_variant(doc) -> Column:
    """Parse JSON text into a VARIANT (NULL stays NULL). Text that Spark cannot parse, such as values
    nested over 1,000 deep, fails the job rather than losing its fields."""
    return F.parse_json(F.col(doc) if isinstance(doc, str) else doc)


def entry(doc_variant: Column, key: str) -> Column:
    """The entry ``key`` of a JSON object as a VARIANT; NULL when the document is not an
    object or has no such key."""
    return F.try_variant_get(doc_variant, _path(key), "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_set(v: Column) -> Column:
    """PHP ``isset``: the entry exists and is not null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def when_present(v: Column, value: Column) -> Column:
    """``value`` only when the payload entry ``v`` is set (the payload exists, has the key,
    and the value is not null); NULL otherwise."""
    return F.when(is_set(v), value)


def json_text(v: Column, doc: Column | None = None, key: str | None = None) -> Column:
    """JSON text of a VARIANT entry; NULL unless it is set. Given the source document and
    key, objects and lists are copied from the source text so their key order is kept."""
    kind = _kind(v)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    out = F.to_json(v)
    if doc is not None and key is not None:
        out = F.when(nested, F.get_json_object(doc, _path(key))).otherwise(out)
    return F.when(is_set(v), out)


def php_text(v: Column) -> Column:
    """PHP's string conversion of a set entry: text as is, integers as digits, true as '1',
    false as '', arrays as 'Array'; NULL when the entry is not set."""
    kind = _kind(v)
    return (F.when(~is_set(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(kind == "BOOLEAN",
                  F.when(F.try_variant_get(v, "$", "boolean"), F.lit("1")).otherwise(F.lit("")))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit("Array"))
            .otherwise(F.to_json(v)))


def php_empty(v: Column) -> Column:
    """PHP ``empty``: missing, null, '', '0', 0, 0.0, false or an empty array."""
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                     "DOUBLE", "FLOAT")
    return (~is_set(v)) | (
        F.when(kind == "STRING", text.isin("", "0"))
        .when(kind == "BOOLEAN", ~F.try_variant_get(v, "$", "boolean"))
        .when(numeric, F.try_variant_get(v, "$", "double") == 0)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.to_json(v).isin("{}", "[]"))
        .otherwise(F.lit(False)))


def empty_to_null(v: Column) -> Column:
    """PHP's text of an entry, or NULL when the entry is PHP-empty (see :func:`php_empty`)."""
    return F.when(~php_empty(v), php_text(v))


def extract_fields(df: DataFrame, doc: str, fields: dict[str, str], mode: str = "isset_text",
                   drop: bool = True) -> DataFrame:
    """Lift entries of a JSON document column into columns ``{column: key}``.

    ``mode`` is ``"isset_text"`` (text when set), ``"empty_text"`` (text unless PHP-empty)
    or ``"isset_json"`` (JSON text when set).
    """
    v = as_variant(doc)
    cols = {}
    for name, key in fields.items():
        e = entry(v, key)
        if mode == "isset_json":
            cols[name] = json_text(e, F.col(doc), key)
        elif mode == "empty_text":
            cols[name] = empty_to_null(e)
        else:
            cols[name] = php_text(e)
    out = df.withColumns(cols)
    return out.drop(doc) if drop else out


def put_field(doc_json, key: str, value_json) -> Column:
    """Set ``key`` in a JSON object (replacing an existing entry) to a JSON value.

    A list becomes an object keyed by positions, and anything else an empty object, first,
    as PHP does when a key is assigned into an array. A NULL value is stored as JSON null.
    """
    doc = F.col(doc_json) if isinstance(doc_json, str) else doc_json
    val = F.col(value_json) if isinstance(value_json, str) else value_json
    trimmed = F.ltrim(doc)
    as_obj = F.from_json(doc, "map<string,variant>")
    arr = F.from_json(doc, "array<variant>")
    as_list = F.map_from_arrays(F.transform(arr, lambda x, i: i.cast("string")), arr)
    empty = F.from_json(F.lit("{}"), "map<string,variant>")
    base = (F.when(trimmed.startswith("{"), as_obj)
            .when(trimmed.startswith("["), as_list).otherwise(empty))
    value = F.coalesce(F.try_parse_json(val), F.parse_json(F.lit("null")))
    merged = F.map_concat(F.map_filter(base, lambda k, v: k != F.lit(key)),
                          F.create_map(F.lit(key), value))
    return F.to_json(merged)


def encode_json(c, escape_slashes: bool = False) -> Column:
    """Write a nested value as JSON text (nulls kept). ``escape_slashes`` writes '/' as '\\/'."""
    out = F.to_json(F.col(c) if isinstance(c, str) else c, {"ignoreNullFields": "false"})
    return F.replace(out, F.lit("/"), F.lit("\\/")) if escape_slashes else out


def decode_json(df: DataFrame, schemas: dict[str, str | None]) -> DataFrame:
    """Read JSON text columns back as nested values: ``from_json`` with a schema, or a
    VARIANT when the schema is ``None``."""
    return df.withColumns({c: (F.from_json(c, s) if s else F.try_parse_json(c))
                           for c, s in schemas.items()})


def json_entries(doc, ordered_list: bool = True) -> Column:
    """Top-level entries of a JSON list or object as ``array<struct<key, value>>`` with the
    value as JSON text; list positions are keys '0', '1', ...; scalars give no entries."""
    d = F.col(doc) if isinstance(doc, str) else doc
    trimmed = F.ltrim(d)
    arr = F.from_json(d, "array<variant>")
    obj = F.from_json(d, "map<string,variant>")
    list_entries = F.transform(arr, lambda x, i: F.struct(i.cast("string").alias("key"),
                                                          F.to_json(x).alias("value")))
    obj_entries = F.transform(F.map_entries(obj), lambda e: F.struct(
        e["key"].alias("key"), F.coalesce(F.to_json(e["value"]), F.lit("null")).alias("value")))
    return (F.when(trimmed.startswith("["), list_entries)
            .when(trimmed.startswith("{"), obj_entries))
