"""How visitors of the new site find what to read next: related posts and a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentmill.functions.words import word_counts, words_of
from contentmill.operators.keys import key_map, linked_keys
from contentmill.plans.migration import Migration
from contentmill.plans.upkeep import publish_tables
from contentmill.sources.sinks import read_published

# Sets of up to this many tags are looked up by their subsets, larger ones are compared tag by tag.
SUBSET_TAGS = 8

SEARCH_INDEX = "search_index"


def public_pages(rows: DataFrame) -> DataFrame:
    """Public posts or events, each once: of several rows for one legacy id, the one with the smallest key."""
    public = rows.where("status = 'public'")
    first = public.groupBy("wp_id").agg(F.min("id").alias("_first"))
    return public.join(first, "wp_id").where("id = _first").drop("_first")


# ---------------------------------------------------------------- related posts

def _best(rows: DataFrame, by: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group. Spark cuts groups down before the shuffle, so a hot one stays small."""
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("_place") <= n)


def _subsets(tags: str) -> Column:
    """Every non-empty subset of an array of at most SUBSET_TAGS tags."""
    masks = F.sequence(F.lit(1), F.expr(f"shiftleft(1, size({tags})) - 1"))
    return F.transform(masks, lambda mask: F.filter(tags, lambda _, i: F.getbit(mask, i) == 1))


def related_posts(m: Migration, length: int = 5) -> DataFrame:
    """For each public post the ``length`` others that share most tags with it, newest first among equals:
    ``(post_id, place, related_id, shared_tags)``.

    Posts with one tag in common are never paired with each other, since a popular tag may be on a third of
    them. A list holds the newest posts for each set of tags that some post carries in full. The posts sought
    are in the lists of the subsets of a post's tags: if one is missing from the list of all tags that it
    shares, enough newer posts share as many. Posts with the same tags look this up together.
    """
    pages = public_pages(m.posts.select("id", "wp_id", "status", "created_at"))
    links = linked_keys(m.src["wp_term_relationships"], key_map(m.tags))
    tags = links.groupBy("_obj").agg(F.sort_array(F.collect_set("_d_id")).alias("tags"))
    posts = pages.join(tags, F.col("wp_id") == F.col("_obj")).select("id", "created_at", "tags")
    newest = [F.desc_nulls_last("created_at"), F.asc("id")]
    # One more than is shown, as a post is in its own lists.
    n = length + 1
    best = _best(posts, ["tags"], newest, n).drop("_place")
    sets = best.select("tags").distinct()
    few = F.size("tags") <= SUBSET_TAGS

    members = best.where(few).select("id", "created_at", F.explode(_subsets("tags")).alias("subset"))
    lists = _best(members, ["subset"], newest, n).drop("_place")
    found = sets.where(few).select("tags", F.explode(_subsets("tags")).alias("subset")).join(lists, "subset") \
        .select("tags", "id", "created_at", F.size("subset").alias("shared"))

    # A set with many tags has too many subsets, so it meets the sets with which it shares a tag directly.
    by_tag = sets.select("tags", F.explode("tags").alias("tag"))
    many = by_tag.where(~few).withColumnRenamed("tags", "other")
    met = by_tag.join(many, "tag").select("tags", "other").distinct()
    met = met.union(met.select("other", "tags")).distinct()
    direct = met.join(best.withColumnRenamed("tags", "other"), "other") \
        .select("tags", "id", "created_at", F.size(F.array_intersect("tags", "other")).alias("shared"))

    ranked = [F.desc("shared"), *newest]
    shared = found.union(direct).groupBy("tags", "id", "created_at").agg(F.max("shared").alias("shared"))
    one = F.struct("_place", F.col("id").alias("related_id"), F.col("shared").cast("bigint").alias("shared_tags"))
    related = _best(shared, ["tags"], ranked, n).groupBy("tags").agg(F.array_sort(F.collect_list(one)).alias("related"))
    others = F.slice(F.filter("related", lambda r: r.related_id != F.col("id")), 1, length)
    return posts.join(related, "tags").select(F.col("id").alias("post_id"), F.posexplode(others).alias("at", "r")) \
        .select("post_id", (F.col("at") + 1).cast("bigint").alias("place"), "r.related_id", "r.shared_tags")


# ---------------------------------------------------------------- search

def search_index(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Words of all public posts and events: ``(word, table, id, in_title, in_content)``, the last two being how
    often the word occurs there. A page's words are counted within its row, so nothing is shuffled for it."""
    pages = public_pages(posts.select("id", "wp_id", "status", "title", "content")).withColumn("table", F.lit("posts")).unionByName(
        public_pages(events.select("id", "wp_id", "status", "title", "content")).withColumn("table", F.lit("events")))
    return word_counts(pages)


def publish_search_index(spark: SparkSession, root: str, index: DataFrame) -> DataFrame:
    """Publish an index under ``root`` and return it as stored. Files hold ranges of words in order, so a filter on
    ``word`` skips all others by their statistics, and the many rows of a common word are spread over files."""
    order = ["word", "table", "id"]
    return publish_tables(spark, root, {SEARCH_INDEX: index.repartitionByRange(*order).sortWithinPartitions(*order)})[SEARCH_INDEX]


def search(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Pages that hold every word of ``text``: ``(table, id, in_title, in_content)``, with how often its words occur
    in each. Without any word there are none."""
    words = sorted(set(words_of(text)))
    hits = read_published(spark, root, SEARCH_INDEX).where(F.col("word").isin(words))
    found = hits.groupBy("table", "id").agg(F.count(F.lit(1)).alias("_n"), F.sum("in_title").alias("in_title"), F.sum("in_content").alias("in_content"))
    return found.where(F.col("_n") == len(words)).drop("_n")
