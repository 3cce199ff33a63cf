"""Related posts, the search index and merged accounts, on small sites built here. All accounts are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.words import PAGES_AT_ONCE, _count_words, words_of
from contentmill.plans import discovery, upkeep
from contentmill.plans.migration import Migration
from contentmill.sources.sinks import read_published
from contentmill.sources.tables import load_sources

from golden import BASE, T0, frames, rows


def site_with_tags():
    """Posts with up to 12 of 14 tags. One tag is on most posts, dates repeat or are missing, and some posts
    are repeated for two thumbnails or are no public ones."""
    rng, data = random.Random(4), rows()
    posts, meta, links = [], [(1, 900, "_wp_attached_file", "a.png"), (2, 900, "_wp_attached_file", "b.png")], []
    for i in range(1, 121):
        when = None if i % 17 == 0 else T0 + dt.timedelta(days=rng.randrange(20))
        posts.append((i, 3, when, "", f"t{i}", "", "draft" if i % 13 == 0 else "publish", "open", f"s{i}", when, 0, "", "post", ""))
        meta.append((i + 10, i, "_thumbnail_id", "900" if i % 11 == 0 else "1"))
        tags = set(rng.sample(range(14), 12 if i % 20 == 0 else rng.randrange(5))) | ({0} if i % 3 else set())
        links += [(i, 100 + t, 0) for t in tags] * (1 + i % 2)
    data |= {"wp_posts": posts, "wp_postmeta": meta, "wp_term_relationships": links,
             "wp_term_taxonomy": [(100 + t, t + 1, "post_tag", "", 0) for t in range(14)],
             "wp_terms": [(t + 1, f"n{t}", f"s{t}", 0) for t in range(14)]}
    return data


def related_by_hand(m, length):
    posts = {}
    for r in sorted(m.posts.collect(), key=lambda r: -r["id"]):
        if r["status"] == "public":
            posts[r["wp_id"]] = r
    keys, tags = {r["id"] for r in posts.values()}, defaultdict(set)
    for r in m.tag_post.collect():
        if r["post_id"] in keys:
            tags[r["post_id"]].add(r["tag_id"])
    age = {r["id"]: -(r["created_at"] - dt.datetime(1900, 1, 1)).total_seconds() if r["created_at"] else 1 for r in posts.values()}
    want = set()
    for p in tags:
        others = sorted((-len(tags[p] & tags[q]), age[q], q) for q in tags if q != p and tags[p] & tags[q])
        want |= {(p, place, q, -n) for place, (n, _, q) in enumerate(others[:length], 1)}
    return want


@pytest.mark.parametrize("length", [1, 5, 200])
def test_related_posts_equal_a_comparison_of_all(spark, length):
    m = Migration(frames(spark, site_with_tags()), MigrationConfig(uploads_base_url=BASE))
    got = [tuple(r) for r in discovery.related_posts(m, length).collect()]
    assert len(got) == len(set(got)) and set(got) == related_by_hand(m, length)


def test_related_posts_of_the_odd_snapshot(spark, data_dir):
    m = Migration(load_sources(spark, f"{data_dir}/odd"), MigrationConfig(on_error="reject"))
    got = {tuple(r) for r in discovery.related_posts(m).collect()}
    assert got and got == related_by_hand(m, 5)


@pytest.mark.parametrize("text, words", [
    (None, []), ("", []), ("<p>Caf&eacute; &amp; Bar</p>", ["café", "bar"]), ("café", ["café"]), ("a<br>b", ["a", "b"]),
    ("x < y", ["x", "y"]), ("a > b <i", ["a", "b", "i"]), ("&lt;b&gt; &amp;lt;", ["b", "lt"]), ("&nosuch; &copy", ["nosuch", "copy"]),
    ("&#1052;&#x418;Р", ["мир"]), ("a&#1;b", ["a", "b"]), ("&#138;", ["š"]), ("&#129;&#0;&#xD800;&#99999999999;", []),
    ("snake_case 3½ it's", ["snake", "case", "3", "it", "s"]), ("J̌", ["ǰ"]), ("a&#" + "9" * 9000 + ";b", ["a", "b"]),
])
def test_words(text, words):
    assert words_of(text) == words


def test_many_open_brackets_take_no_longer_than_others():
    assert words_of("<" * 300_000 + "end") == ["end"]


def test_index_equals_words_of_every_public_page(spark, scratch):
    page = lambda i, wp, status, title, content: (i, wp, status, title, content)
    posts = [page(1, 10, "public", "News News", "<b>news</b> of the city"), page(2, 10, "public", "News News", "<b>news</b> of the city"),
             page(3, 11, "draft", "hidden", "hidden"), page(4, 12, "public", None, None), page(5, 13, "public", "City", None)]
    events = [page(1, 20, "public", "City day", "city " * 50_000), page(2, 21, "Public", "no", "no")]
    columns = "id long, wp_id long, status string, title string, content string"
    index = discovery.search_index(spark.createDataFrame(posts, columns), spark.createDataFrame(events, columns))
    stored = discovery.publish_search_index(spark, scratch, index)
    want = set()
    for table, pages in (("posts", [posts[0], posts[4]]), ("events", [events[0]])):
        for i, _, _, title, content in pages:
            a, b = Counter(words_of(title)), Counter(words_of(content))
            want |= {(w, table, i, a[w], b[w]) for w in a | b}
    got = [tuple(r) for r in stored.collect()]
    assert len(got) == len(want) and set(got) == want
    found = lambda text: {tuple(r) for r in discovery.search(spark, scratch, text).collect()}
    assert found("CITY") == {("posts", 1, 0, 1), ("posts", 5, 1, 0), ("events", 1, 1, 50_000)}
    assert found("city, news!") == {("posts", 1, 2, 2)}
    assert found("hidden") == found("") == found("city nowhere") == set()


def test_few_pages_are_counted_at_a_time():
    pages = pa.RecordBatch.from_pylist([{"table": "posts", "id": i, "title": "City", "content": f"city day{i}"} for i in range(1000)])
    found = list(_count_words(iter([pages])))
    assert sum(b.num_rows for b in found) == 2000
    assert all(len(set(b.column("id").to_pylist())) <= PAGES_AT_ONCE for b in found)


def test_a_word_is_looked_up_in_few_files(spark, scratch):
    words = [(f"w{i:05}", "posts", i, 0, 1) for i in range(20_000)]
    index = spark.createDataFrame(words, "word string, table string, id long, in_title long, in_content long")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # makes one file of so few rows
    spark.conf.set(merging, "false")
    try:
        stored = discovery.publish_search_index(spark, scratch, index)
    finally:
        spark.conf.unset(merging)
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("word").alias("a"), F.max("word").alias("b")).collect()
    assert len(ranges) > 1 and sum(r["a"] <= "w07777" <= r["b"] for r in ranges) == 1


def test_accounts_with_one_address_become_one(spark, scratch):
    emails = {1: "Ann@example.com", 2: "ánn@example.com ", 3: "bob@example.com", 4: "", 5: "  ", 6: "ANN@EXAMPLE.COM", 7: None, 8: None}
    posts, events = [(1, 1), (2, 2), (3, 2), (4, 3), (5, 5), (6, None)], [(1, 6), (2, 99)]
    upkeep.publish_tables(spark, scratch, {
        "users": spark.createDataFrame(list(emails.items()), "id long, email string"),
        "posts": spark.createDataFrame(posts, "id long, user_id long"), "events": spark.createDataFrame(events, "id long, user_id long")})
    got = {tuple(r) for r in upkeep.merge_duplicate_accounts(spark, scratch).select("id", "outcome", "kept_id", "posts", "events").collect()}
    assert got == {(1, "kept", 1, 1, 0), (2, "merged", 1, 2, 0), (6, "merged", 1, 0, 1), (4, "unresolved", None, 0, 0), (5, "unresolved", None, 1, 0)}
    read = lambda name, column="user_id": sorted(map(tuple, read_published(spark, scratch, name).select("id", column).collect()))
    assert read("users", "email") == [(i, e) for i, e in emails.items() if i not in (2, 6)]
    assert read("posts") == [(1, 1), (2, 1), (3, 1), (4, 3), (5, 5), (6, None)] and read("events") == [(1, 1), (2, 99)]
    # Nothing is left to merge, and doing it again changes nothing.
    assert {r["outcome"] for r in upkeep.merge_duplicate_accounts(spark, scratch).collect()} == {"unresolved"}
