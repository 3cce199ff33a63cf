"""The golden site: every target compared with rows worked out by hand."""

import dataclasses
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.credentials import backend
from contentmill.plans.migration import Migration

from golden import BASE, PAYLOAD_A, frames, rows

CFG = MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4)


def tuples(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def m(spark):
    return Migration(frames(spark), CFG)


def test_users(m):
    assert tuples(m.users, "id", "wp_id", "name") == [(1, 3, "admin"), (2, 8, "anna")]
    row = m.users.filter("id = 1").first()
    assert row["password"].startswith("$2y$04$")
    assert backend().verify(b"admin_2015-03-01 10:00:00", row["password"])
    assert row["remember_token"] is None
    assert row["created_at"] == row["updated_at"] == dt.datetime(2015, 3, 1, 10, 0, 0)


def test_dimensions(m):
    assert tuples(m.tags, "id", "wp_id", "name") == [(1, 102, "City")]
    assert tuples(m.categories, "id", "wp_id", "parent") == [(1, 100, 0), (2, 101, 51)]
    assert tuples(m.event_types, "id", "wp_id", "name") == [(1, 103, "Cinema"), (2, 104, "Kids")]
    assert tuples(m.event_places, "id", "wp_id", "address", "phone") == \
        [(1, 105, "Мира 1", "12345"), (2, 106, None, None)]


def test_remapped_parent(m):
    assert tuples(m.categories_remapped_parent, "id", "wp_id", "parent") == [(1, 100, None), (2, 101, 1)]


def test_links(m):
    assert tuples(m.tag_post, "id", "post_id", "tag_id") == [(1, 1, 1)]
    assert tuples(m.category_post, "id", "post_id", "category_id") == [(1, 1, 1), (2, 1, 2), (3, 2, 1)]


def test_posts(m):
    assert tuples(m.posts, "id", "wp_id", "user_id", "status", "allow_comments", "thumbnail") == [
        (1, 10, 2, "public", True, "2017/01/a.jpg"),
        (2, 11, 1, "public", False, "old/b.jpg"),
        (3, 12, 1, "draft", True, "old/c.jpg"),
        (4, 14, 2, "private", False, None),
    ]


def test_events(m):
    got = {r["id"]: r for r in m.events.collect()}
    assert sorted((r["id"], r["wp_id"], r["user_id"], r["event_type_id"], r["event_place_id"], r["status"])
                  for r in got.values()) == [
        (1, 20, 2, 1, 1, "public"), (2, 20, 2, 2, 1, "public"),
        (3, 21, 1, 1, 1, "draft"), (4, 22, 1, 2, 2, "trash")]
    for i in (1, 2):
        r = got[i]
        assert (r["startDate"], r["endDate"]) == (dt.date(2017, 2, 24), dt.date(2017, 2, 25))
        assert r["thumbnail"] == "logo.png" and r["price"] == "5"
        assert json.loads(r["schedule"]) == ["18:00", "20:30"]
        assert json.loads(r["meta"]) == {"year": 2017, "genre": "драма", "trailer": "v/1"}
    r3 = got[3]
    assert all(r3[c] is None for c in ("startDate", "endDate", "thumbnail", "price", "schedule", "meta"))
    r4 = got[4]
    assert r4["startDate"] is None and r4["thumbnail"] is None and r4["meta"] is None
    assert r4["price"] == "0" and json.loads(r4["schedule"]) == []


def test_chronological(m):
    got = tuples(m.posts_chronological(), "wp_id", "user_id", "thumbnail")
    assert got == [(10, 8, None), (11, 99, "http://example.com/uploads/old/b.jpg"),
                   (12, 3, "http://example.com/uploads/old/c.jpg"), (13, 3, None), (14, 8, None)]
    orders = tuples(m.posts_chronological(), "load_order", "wp_id")
    assert orders == [(1, 10), (2, 11), (3, 12), (4, 13), (5, 14)]


def test_first_match(m):
    assert tuples(m.events_first_match, "wp_id", "event_type_id", "event_place_id") == \
        [(20, 1, 1), (21, 1, 1), (22, 2, 2)]


def _variant(spark, change):
    data = rows()
    change(data)
    return Migration(frames(spark, data), CFG)


def test_second_venue_payload_multiplies_events(spark):
    def change(d):
        d["wp_place_afishameta"].append((56, 'a:1:{s:7:"address";s:4:"Hall";}'))
    m = _variant(spark, change)
    assert m.event_places.count() == 3
    assert m.events.filter("wp_id = 20").count() == 4


def test_second_attachment_path_doubles_posts_not_events(spark):
    def change(d):
        d["wp_postmeta"].append((99, 91, "_wp_attached_file", "2018/05/logo.png"))
    m = _variant(spark, change)
    assert m.posts.filter("wp_id = 12").count() == 2
    assert m.posts.filter("wp_id = 14").count() == 2
    assert m.events.count() == 4
    assert m.events.filter("wp_id = 20").select("thumbnail").distinct().first()[0] == "logo.png"


def test_loose_thumbnail_reference(spark):
    def change(d):
        d["wp_postmeta"][0] = (1, 10, "_thumbnail_id", "90abc")
    m = _variant(spark, change)
    assert m.posts.filter("wp_id = 10").first()["thumbnail"] == "2017/01/a.jpg"


def test_time_zone_moves_dates(spark):
    m = Migration(frames(spark), MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4,
                                                 tz="Etc/GMT-3"))
    r = m.events.filter("wp_id = 20").first()
    assert (r["startDate"], r["endDate"]) == (dt.date(2017, 2, 25), dt.date(2017, 2, 26))


@pytest.mark.parametrize("value,expected", [("", dt.date(1970, 1, 1)), ("-1", None), ("soon", dt.date(1970, 1, 1))])
def test_odd_start_dates(spark, value, expected):
    def change(d):
        d["wp_postmeta"] = [(i, p, k, value if k == "from_date" else v) for i, p, k, v in d["wp_postmeta"]]
    m = _variant(spark, change)
    assert m.events.filter("wp_id = 20").first()["startDate"] == expected


def test_payload_without_trailer_keeps_null_trailer(spark):
    def change(d):
        d["wp_postmeta"] = [(i, p, k, v.replace('s:7:"trailer";s:3:"v/1";', "").replace("a:4:", "a:3:", 1)
                             if k == "afisha-option" and p == 20 else v) for i, p, k, v in d["wp_postmeta"]]
    m = _variant(spark, change)
    meta = json.loads(m.events.filter("wp_id = 20").first()["meta"])
    assert meta == {"year": 2017, "genre": "драма", "trailer": None}


def test_sessions_with_gaps_become_an_object(spark):
    def change(d):
        d["wp_postmeta"] = [(i, p, k, v.replace('i:0;s:5:"18:00";i:1;', 'i:1;s:5:"18:00";i:2;')
                             if k == "afisha-option" and p == 20 else v) for i, p, k, v in d["wp_postmeta"]]
    m = _variant(spark, change)
    assert json.loads(m.events.filter("wp_id = 20").first()["schedule"]) == {"1": "18:00", "2": "20:30"}


def test_corrupt_payload_rejected_or_failing(spark):
    cut = PAYLOAD_A[:40]

    def change(d):
        d["wp_postmeta"] = [(i, p, k, cut if k == "afisha-option" and p == 20 else v)
                            for i, p, k, v in d["wp_postmeta"]]
    m = _variant(spark, change)
    assert m.events.count() == 4
    assert m.events.filter("wp_id = 20").first()["price"] is None
    assert tuples(m.listing_rejects, "wp_id", "payload") == [(20, cut)]
    with pytest.raises(Exception, match="corrupt serialized value"):
        Migration(m.src, dataclasses.replace(CFG, on_error="fail")).events.collect()


def test_missing_term_gives_null_names(spark):
    def change(d):
        d["wp_terms"] = [t for t in d["wp_terms"] if t[0] != 53]
    m = _variant(spark, change)
    assert tuples(m.tags, "wp_id", "name", "slug") == [(102, None, None)]


def test_events_keep_row_count(m):
    assert m.events.count() == m.events_base.count()
    assert m.events.select(F.max("id")).first()[0] == 4
