"""A small hand-written site whose migrated rows were worked out by hand.

All names, e-mails and payloads are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from contentmill.schemas import SOURCE_SCHEMAS

BASE = "http://example.com/uploads/"

PAYLOAD_A = ('a:4:{s:5:"price";s:1:"5";s:9:"kino_data";a:2:{s:4:"year";i:2017;s:5:"genre";'
             's:10:"драма";}s:7:"trailer";s:3:"v/1";s:8:"sessions";a:2:{i:0;s:5:"18:00";'
             'i:1;s:5:"20:30";}}')
PAYLOAD_B = 'a:3:{s:5:"price";s:1:"0";s:7:"trailer";s:3:"v/2";s:8:"sessions";a:0:{}}'
PAYLOAD_C = 'a:2:{s:7:"address";s:10:"Мира 1";s:5:"phone";s:5:"12345";}'
PAYLOAD_D = 'a:2:{s:7:"address";s:0:"";s:5:"phone";s:1:"0";}'

T0 = dt.datetime(2016, 1, 1, 12, 0, 0)


def _post(pid, author, ptype, status, comments):
    return (pid, author, T0 + dt.timedelta(days=pid), f"<p>body {pid}</p>", f"Title {pid}", "",
            status, comments, f"slug-{pid}", T0 + dt.timedelta(days=pid + 1), 0,
            f"http://example.com/?p={pid}", ptype, "")


def rows():
    users = [(3, "admin", "", "admin", "admin@example.com", dt.datetime(2015, 3, 1, 10, 0, 0), "Admin"),
             (8, "anna", "", "anna", "anna@example.com", dt.datetime(2016, 7, 15, 8, 30, 0), "Anna")]
    posts = [_post(10, 8, "post", "publish", "open"), _post(11, 99, "post", "pending", "closed"),
             _post(12, 3, "post", "auto-draft", "open"), _post(13, 3, "post", "publish", "open"),
             _post(14, 8, "post", "private", "closed"), _post(20, 8, "afisha", "publish", "open"),
             _post(21, 99, "afisha", "auto-draft", "open"), _post(22, 3, "afisha", "trash", "open"),
             _post(30, 3, "page", "publish", "open")]
    meta = [(10, "_thumbnail_id", "90"), (11, "thumbnail", "http://example.com/uploads/old/b.jpg"),
            (12, "_thumbnail_id", "91"), (12, "thumbnail", "http://example.com/uploads/old/c.jpg"),
            (14, "_thumbnail_id", "91"), (14, "_thumbnail_id", "200"),
            (20, "_thumbnail_id", "91"), (20, "from_date", "1487970000"), (20, "to_date", "1488056400"),
            (20, "afisha-option", PAYLOAD_A), (22, "afisha-option", PAYLOAD_B),
            (30, "_thumbnail_id", "90"),
            (90, "_wp_attached_file", "2017/01/a.jpg"), (91, "_wp_attached_file", "logo.png"),
            (200, "_wp_attached_file", "2017/02/z.jpg")]
    links = [(10, 100), (10, 101), (10, 102), (11, 100), (13, 102), (20, 103), (20, 104), (20, 105),
             (21, 107), (22, 104), (22, 106), (30, 100)]
    tax = [(100, 51, "category", "News desk", 0), (101, 52, "category", "", 51),
           (102, 53, "post_tag", "", 0), (103, 54, "section_afisha", "Films", 0),
           (104, 55, "section_afisha", "", 0), (105, 56, "place_afisha", "", 0),
           (106, 57, "place_afisha", "", 0), (107, 58, "place_afisha", "", 0)]
    terms = [(51, "News", "news"), (52, "Sport", "sport"), (53, "City", "city"), (54, "Cinema", "cinema"),
             (55, "Kids", "kids"), (56, "Hall", "hall"), (57, "Park", "park"), (58, "Club", "club")]
    return {
        "wp_users": users,
        "wp_posts": posts,
        "wp_postmeta": [(i + 1, p, k, v) for i, (p, k, v) in enumerate(meta)],
        "wp_terms": [(t, n, s, 0) for t, n, s in terms],
        "wp_term_taxonomy": tax,
        "wp_term_relationships": [(o, t, 0) for o, t in links],
        "wp_place_afishameta": [(56, PAYLOAD_C), (57, PAYLOAD_D)],
    }


def frames(spark, data=None):
    data = data or rows()
    return {name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in data.items()}
