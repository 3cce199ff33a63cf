"""What the new site's pages and its move need from the migrated tables: the calendar of listings,
the image files to copy, and where old addresses lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentmill.operators.chains import nearest_ends
from contentmill.plans.migration import ATTACHED_FILE, Migration


def event_calendar(events: DataFrame) -> DataFrame:
    """How many public listings of each event type run on any day, as stretches of days with the
    same number: ``(event_type_id, from_day, to_day, listings)``.

    A listing runs from its start to its end date, or on its start date alone if the end is missing
    or earlier. Starts and ends are summed per type and day first, so the running count of a type
    sorts one row per date, however many listings it has.
    """
    runs = events.where("status = 'public' and startDate is not null").select(
        "event_type_id", "wp_id", F.col("startDate").alias("first"),
        F.greatest("startDate", "endDate").alias("last")).distinct()
    changes = runs.select("event_type_id", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("n")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("n")))).alias("c")) \
        .groupBy("event_type_id", F.col("c.day").alias("from_day")).agg(F.sum("c.n").alias("n")).where("n != 0")
    by_day = Window.partitionBy("event_type_id").orderBy("from_day")
    return changes.select(
        "event_type_id", "from_day", F.date_sub(F.lead("from_day").over(by_day), 1).alias("to_day"),
        F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("listings")).where("listings > 0")


def media_manifest(m: Migration) -> DataFrame:
    """Every image path that migrated posts or events show or the old uploads hold, with the number
    of posts and events that show it and whether the uploads hold it."""
    def shown(rows: DataFrame, column: str) -> DataFrame:
        # Distinct pairs are counted, so one image on a large share of the rows is combined early.
        return rows.select(F.col("thumbnail").alias("path"), "wp_id").distinct() \
            .groupBy("path").agg(F.count(F.lit(1)).alias(column))

    held = m.src["wp_postmeta"].where(F.col("meta_key") == F.lit(ATTACHED_FILE)) \
        .select(F.col("meta_value").alias("path"), F.lit(True).alias("stored")).distinct()
    parts = shown(m.posts_detail, "posts").unionByName(shown(m.events, "events"), allowMissingColumns=True) \
        .unionByName(held, allowMissingColumns=True)
    return parts.where("path != ''").groupBy("path").agg(
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.max("stored"), F.lit(False)).alias("stored"))


def legacy_redirects(m: Migration) -> DataFrame:
    """Where each address of the old site leads: to its own migrated post or event, else to that of
    its nearest migrated ancestor, ``hops`` parents away, else nowhere (NULLs)."""
    rows = m.src["wp_posts"].select(F.col("ID").alias("wp_id"), F.col("guid").alias("legacy_url"), "post_parent")
    pages = m.posts_detail.select("wp_id", "id", F.lit("posts").alias("target")) \
        .unionByName(m.events_detail.select("wp_id", "id", F.lit("events").alias("target"))) \
        .groupBy(F.col("wp_id").alias("end"), "target").agg(F.min("id").alias("target_id"))
    links = rows.where("post_parent != 0").join(pages, F.col("wp_id") == F.col("end"), "left_anti") \
        .select(F.col("wp_id").alias("node"), F.col("post_parent").alias("next"))
    reached = nearest_ends(links, pages).unionByName(
        pages.select(F.col("end").alias("node"), "end", F.lit(0).cast("bigint").alias("hops")))
    return rows.join(reached.join(pages, "end"), F.col("wp_id") == F.col("node"), "left") \
        .select("wp_id", "legacy_url", "target", "target_id", "hops")
