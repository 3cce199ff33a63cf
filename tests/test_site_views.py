"""Calendar, image list and redirects on small sites built here."""

import datetime as dt
from collections import defaultdict

from contentmill.config import MigrationConfig
from contentmill.operators.chains import nearest_ends
from contentmill.plans.migration import Migration
from contentmill.plans.site_views import event_calendar, legacy_redirects, media_manifest

from golden import BASE, frames


def test_calendar_equals_counts_by_day(spark):
    def day(n):
        return None if n is None else dt.date(2016, 1, 1) + dt.timedelta(days=n)

    # Type, listing, status, first and last day; a listing may repeat for several venues.
    data = [(1, 1, "public", 0, 5), (1, 1, "public", 0, 5), (1, 2, "public", 3, 9), (1, 3, "public", 6, None),
            (1, 4, "public", 12, 10), (1, 5, "draft", 0, 30), (1, 6, "public", None, 4), (2, 7, "public", 2, 2),
            (2, 8, "public", 3, 3), (2, 9, "public", 5, 6)]
    events = spark.createDataFrame([(t, w, s, day(a), day(b)) for t, w, s, a, b in data],
                                   "event_type_id long, wp_id long, status string, startDate date, endDate date")
    want = defaultdict(set)
    for t, w, s, a, b in data:
        if s == "public" and a is not None:
            for n in range(a, max(a, a if b is None else b) + 1):
                want[t, day(n)].add(w)
    got = {}
    stretches = event_calendar(events).collect()
    for r in stretches:
        for n in range((r["to_day"] - r["from_day"]).days + 1):
            key = r["event_type_id"], r["from_day"] + dt.timedelta(days=n)
            assert key not in got
            got[key] = r["listings"]
    assert got == {k: len(v) for k, v in want.items()}
    # Neighbouring days with the same count are one stretch.
    assert [(r["from_day"], r["to_day"]) for r in stretches if r["event_type_id"] == 2 and r["from_day"] < day(5)] == \
        [(day(2), day(3))]


def test_chains_of_any_length_circles_and_breaks(spark):
    long_chain = [(i, i - 1) for i in range(101, 141)]           # 140 leads to the end 100 in 40 steps
    circle = [(1, 2), (2, 3), (3, 1), (4, 1)]
    broken = [(10, 11), (11, 999)]
    links = spark.createDataFrame(long_chain + circle + broken, "node long, next long")
    ends = spark.createDataFrame([(100,), (100,), (50,)], "end long")
    got = sorted(tuple(r) for r in nearest_ends(links, ends).select("node", "end", "hops").collect())
    assert got == [(i, 100, i - 100) for i in range(101, 141)]


def test_images_and_redirects_of_a_small_site(spark):
    m = Migration(frames(spark), MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4))
    posts, events = m.posts.collect(), m.events.collect()
    files = {r["meta_value"] for r in m.src["wp_postmeta"].where("meta_key = '_wp_attached_file'").collect()}
    paths = {r["thumbnail"] for r in posts + events} | files
    want = {(p, len({r["wp_id"] for r in posts if r["thumbnail"] == p}),
             len({r["wp_id"] for r in events if r["thumbnail"] == p}), p in files) for p in paths if p}
    got = media_manifest(m).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want

    redirects = {r["wp_id"]: r for r in legacy_redirects(m).collect()}
    assert len(redirects) == m.src["wp_posts"].count()
    for name, rows in (("posts", posts), ("events", events)):
        for wp_id in {r["wp_id"] for r in rows}:
            r = redirects[wp_id]
            assert (r["target"], r["hops"]) == (name, 0)
            assert r["target_id"] == min(x["id"] for x in rows if x["wp_id"] == wp_id)
