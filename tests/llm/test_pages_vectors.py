"""Main text of pages, links of vectors, and connected components."""

import random

import numpy as np
import pyarrow as pa

from contentmill.llm import html_text, vectors
from contentmill.llm.components import components

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/x">X, Y, Z</a></li></ul></nav>
<div id="cookie-notice">We use cookies, many, many of them.</div>
<div class="post"><h1>A  title</h1><p>First, one &amp; <b>on</b>ly &#233;<br>line.<p>Second, with <a href="#">a link</a>.
<ul><li>item</li></ul><!-- <p>hidden</p> --><form><p>Subscribe</p></form></div>
<section class="comments"><p>I disagree, strongly, with all, of this, and more, and more.</p></section>
<footer>&copy; nobody</footer>"""
ARTICLE = "A title First, one & only é line. Second, with a link. item"


def test_article_is_kept_and_the_rest_dropped():
    assert html_text.main_text(PAGE) == ARTICLE


def test_odd_pages():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>only a menu</nav>") == ""
    assert html_text.main_text("plain text") == "plain text"
    assert html_text.main_text("<article><p>cut o") == "cut o"
    assert html_text.main_text("<div>" * 3000 + "<p>deep</p>") == "deep"
    assert html_text.main_text("<article><p>kept</p><b never closed") == "kept"


def test_wrappers_open_tags_and_short_sections():
    """Layouts without <article> and <main>, made up for the test."""
    story = "<h1>Title</h1><p>The first, long, paragraph of the story.</p><p>And the second, which is long as well.</p>"
    text = "Title The first, long, paragraph of the story. And the second, which is long as well."
    menu = '<div class="menu"><a href="/a">One</a> <a href="/b">Two</a></div>'
    assert html_text.main_text(f'<div class="content has-sidebar">{menu}<div>{story}</div></div>') == text
    assert html_text.main_text(f"<form action='/'>{menu}<div>{story}</div><input></form>") == text
    assert html_text.main_text('<div><p>First one, of two.<p class="ad">Buy now<p>Second paragraph, the last.</div>') == "First one, of two. Second paragraph, the last."
    assert html_text.main_text("<p>super<wbr>cali, fragilistic</p>") == "supercali, fragilistic"
    sections = f"<div><div>{story * 4}</div><h2>In short</h2><div><p>A short closing section, all the same, of the article that belongs to it, as anyone can see at once.</p></div></div>"
    found = html_text.main_text(f"{menu}{sections}<div class='comments'><article class='comment'><p>No, I disagree, strongly.</p></article></div>")
    assert found == " ".join([text] * 4) + " In short A short closing section, all the same, of the article that belongs to it, as anyone can see at once."


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in html_text.extract_pages(pages).collect()) == [0, len(ARTICLE), len(ARTICLE)]


def test_links_equal_all_pairs(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + rnd.standard_normal(16) * (0.02 if i % 3 else 0.2)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(700)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [1.0, None]), (None, rows[5][1])]
    frame = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, label int, links string")
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    alike, group = x @ x.T >= vectors.SIMILAR, ids.copy()
    while True:
        new = np.array([group[a].min() for a in alike])
        if (new == group).all():
            break
        group = new
    expected = {(int(i), int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, alike.sum(1), group, strict=True)}
    got = {tuple(r) for r in vectors.near_vectors(frame).collect()}
    assert got == expected | {(i, 0, i, True) for i, _ in odd}


def test_links_within_a_crowd(spark):
    """40,000 made-up vectors at a mutual cosine of 0.88: few are linked, and all lie close together."""
    rnd = np.random.default_rng(8)
    noise = rnd.standard_normal((40_000, 64))
    partner = noise[:600] * 0.65 + rnd.standard_normal((600, 64)) * 0.76
    x = np.concatenate([noise, partner]) * np.sqrt(0.12 / 64)
    x[:, 0] += np.sqrt(0.88)
    order = rnd.permutation(len(x))
    frame = spark.createDataFrame(pa.table({"vec_id": order, "embedding": pa.array(list(x), pa.list_(pa.float64()))}))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pairs = {}
    for at in range(0, len(x), 2000):
        for a, b in zip(*np.nonzero(x[at : at + 2000] @ x.T >= vectors.SIMILAR), strict=True):
            pairs.setdefault(int(order[a + at]), set()).add(int(order[b]))
    links = {r.vec_id: r.n_links for r in vectors.near_vectors(frame).where("n_links > 0").collect()}
    expected = {i: len(others) - 1 for i, others in pairs.items() if len(others) > 1}
    assert len(expected) > 500
    assert all(expected.get(i, 0) >= n for i, n in links.items())
    assert sum(links.values()) >= 0.97 * sum(expected.values())


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 900)] + [(950, 950), (7, 900)] + [(900, 501)] * 2
    rnd.shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(500, 901)], 7)}
