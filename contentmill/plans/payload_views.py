"""Every serialized payload row decoded, for inspection and for building the reject tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.functions.payloads import (as_variant, decode_serialized_column, entry, json_text,
                                            empty_to_null, php_text)


def listing_options(postmeta: DataFrame) -> DataFrame:
    """Each ``afisha-option`` row: whether it decodes, its JSON, and its price, trailer (as
    text), film data and sessions (as JSON). Entries are read only from arrays."""
    rows = postmeta.filter(F.col("meta_key") == F.lit("afisha-option")) \
        .select("meta_id", "post_id", F.col("meta_value").alias("payload"))
    dec = decode_serialized_column(rows, "payload", out="doc", on_error="reject")
    v = as_variant(F.col("doc"))
    return dec.select(
        "meta_id", "post_id", F.col("doc_ok").alias("ok"), "doc",
        php_text(entry(v, "price")).alias("price"),
        php_text(entry(v, "trailer")).alias("trailer"),
        json_text(entry(v, "kino_data"), F.col("doc"), "kino_data").alias("kino_data"),
        json_text(entry(v, "sessions"), F.col("doc"), "sessions").alias("sessions"))


def venue_payloads(venue_meta: DataFrame) -> DataFrame:
    """Each venue payload row (repeats included): whether it decodes, its JSON, and address
    and phone unless PHP-empty."""
    dec = decode_serialized_column(venue_meta, "meta_value", out="doc", on_error="reject")
    v = as_variant(F.col("doc"))
    addr, phone = entry(v, "address"), entry(v, "phone")
    return dec.select("place_afisha_id", "meta_value", F.col("doc_ok").alias("ok"), "doc",
                      empty_to_null(addr).alias("address"),
                      empty_to_null(phone).alias("phone"))
