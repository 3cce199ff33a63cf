"""Quality rules: every planted violation is reported, and nothing else."""

import datetime as dt

import pytest

from contentmill.config import MigrationConfig
from contentmill.operators.quality import cascade_delete, check_references, check_unique, validate_accounts
from contentmill.plans import convert
from contentmill.plans.migration import Migration
from contentmill.schemas import SOURCE_SCHEMAS, TARGETS

from golden import BASE, frames, rows

CFG = MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4)


def violations(spark, change):
    data = rows()
    change(data)
    m = Migration(frames(spark, data), CFG)
    got = convert.target_violations(m.targets(), CFG.email_collation).collect()
    return {(r["table"], r["column"], r["rule"]) for r in got}


def test_clean_site_has_no_violations(spark):
    assert violations(spark, lambda d: None) == set()


def test_future_status_is_a_domain_violation(spark):
    def change(d):
        d["wp_posts"] = [p[:6] + ("future",) + p[7:] if p[0] == 10 else p for p in d["wp_posts"]]
    assert violations(spark, change) == {("posts", "status", "domain")}


def test_missing_term_breaks_required_names(spark):
    def change(d):
        d["wp_terms"] = [t for t in d["wp_terms"] if t[0] != 53]
    assert violations(spark, change) == {("tags", "name", "required"), ("tags", "slug", "required")}


def test_case_blind_email_collision(spark):
    def change(d):
        # A made-up account for the test.
        d["wp_users"].append((9, "boss", "", "boss", "ADMIN@example.com", dt.datetime(2016, 1, 1), "Boss"))
    assert violations(spark, change) == {("users", "email", "unique")}


def test_accent_and_trailing_space_collide_but_leading_space_does_not(spark):
    def change(d):
        # Made-up accounts for the test.
        d["wp_users"].append((9, "a2", "", "a2", "ánna@example.com ", dt.datetime(2016, 1, 1), "A"))
        d["wp_users"].append((10, "a3", "", "a3", " anna@example.com", dt.datetime(2016, 1, 1), "A"))
    data = rows()
    change(data)
    m = Migration(frames(spark, data), CFG)
    got = sorted((r["row_key"], r["group_size"]) for r in check_unique(m.user_rows, "email", CFG.email_collation).collect())
    assert got == [(2, 2), (3, 2)]


@pytest.mark.parametrize("change,expected", [
    (lambda d: d.__setitem__("wp_posts", [p[:4] + ("T" * 256,) + p[5:] if p[0] == 10 else p for p in d["wp_posts"]]),
     {("posts", "title", "length")}),
    (lambda d: d.__setitem__("wp_posts", [p[:3] + ("я" * 40000,) + p[4:] if p[0] == 20 else p for p in d["wp_posts"]]),
     {("events", "content", "length")}),
    (lambda d: d.__setitem__("wp_posts", [p[:2] + (dt.datetime(1969, 5, 1),) + p[3:] if p[0] == 10 else p
                                          for p in d["wp_posts"]]),
     {("posts", "created_at", "timestamp")}),
])
def test_bounds(spark, change, expected):
    assert violations(spark, change) == expected


def test_dangling_link_is_a_reference_violation(spark):
    m = Migration(frames(spark), CFG)
    bad = spark.createDataFrame([(9, 99, 1)], "id bigint, post_id bigint, tag_id bigint")
    got = check_references(m.tag_post.unionByName(bad), "post_id", m.posts, table="tag_post").collect()
    assert [(r["row_key"], r["column"]) for r in got] == [(9, "post_id")]


def test_cascade_delete_removes_links(spark):
    m = Migration(frames(spark), CFG)
    tables = {"posts": m.posts, "tag_post": m.tag_post, "category_post": m.category_post}
    keys = spark.createDataFrame([(1,)], "id bigint")
    remaining, removed = cascade_delete(tables, "posts", keys, {"tag_post": "post_id", "category_post": "post_id"})
    assert sorted((r["table"], r["id"]) for r in removed.collect()) == \
        [("category_post", 1), ("category_post", 2), ("posts", 1), ("tag_post", 1)]
    assert remaining["posts"].count() == 3 and remaining["category_post"].count() == 1


def test_bounds_spec_limits():
    limits = TARGETS["posts"].char_limits()
    assert limits["slug"] == 200 and limits["title"] == 255 and "content" not in limits
    assert TARGETS["users"].char_limits()["remember_token"] == 100
    assert TARGETS["events"].int_ranges()["user_id"] == (-2147483648, 2147483647)


def test_sign_up_rules(spark):
    # Made-up sign-up forms for the test.
    reqs = [(1, "Ann", "new@example.com", "secret1", "secret1", dt.datetime(2017, 1, 1)),
            (2, "  ", "bad address", "abc", "abd", dt.datetime(2017, 1, 1)),
            (3, "Bob", "ADMIN@EXAMPLE.COM", None, None, dt.datetime(2017, 1, 1)),
            (3, "Bob", "ADMIN@EXAMPLE.COM", None, None, dt.datetime(2017, 1, 1)),
            (4, "N" * 256, "a@b", "longenough", "longenough", dt.datetime(2017, 1, 1)),
            (5, "Eve", "x" * 65 + "@example.com", "longenough", "different", dt.datetime(2017, 1, 1))]
    m = Migration(frames(spark), CFG)
    got = validate_accounts(spark.createDataFrame(reqs, SOURCE_SCHEMAS["account_requests"]), m.user_rows,
                            CFG.email_collation).collect()
    assert sorted((r["request_id"], r["field"], r["rule"]) for r in got) == [
        (2, "email", "email"), (2, "name", "required"), (2, "password", "confirmed"), (2, "password", "min"),
        (3, "email", "unique"), (3, "password", "required"),
        (4, "email", "email"), (4, "name", "max"),
        (5, "email", "email"), (5, "password", "confirmed")]
