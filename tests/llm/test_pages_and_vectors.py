"""Page texts and vector links, on small made-up pages and vectors."""

import numpy as np
import pytest

from clickmart.llm import pages, vectors

PAGE = (
    "<html><head><title>t</title><script>if (a < b) c('<p>')</script></head><body><header>Site</header>"
    "<ul class='menu'><li><a href='/'>Home</a></ul><div class=content><h1>Title {n}</h1><p>One &amp; <b>two</b>\n {n}"
    "<p>Three<div class='post-comments'><p>Nice!</div><aside>More</aside></div><form>Mail</form><footer>End</footer></body>"
)


def test_article_is_cut_out_of_its_page(spark):
    rows = [(i, f"http://Host.example/{i}", PAGE.replace("{n}", str(i))) for i in range(5)]
    rows += [(10, None, None), (11, "x", ""), (12, None, "plain <i>text</i>")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nOne & two {i}\nThree" for i in range(5)} | {10: "", 11: "", 12: "plain text"}


def test_names_after_a_long_attribute_count():
    advert = f"<div style='{'color: red; ' * 50}' class='advert'>Buy</div>"
    assert pages.main_text(f"<article><p>One</p>{advert}<p>Two</p></article>") == "One\nTwo"


def test_wrapper_has_optional_and_repeated_parts():
    wrapper = pages.Part()
    for page in ("<h1>a</h1><p>b</p><p>c</p>", "<h1>a</h1><p>d</p><hr>"):
        wrapper.align(pages.read(page))
    assert wrapper.pattern() == "h1[text] p[#]+ (hr)?"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 16))
    near = base[rng.integers(0, 10, 120)] + rng.standard_normal((120, 16)) * 0.12
    x = np.concatenate([base, near, near[:3], near[:2] * 2]).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = u @ u.T >= 0.95
    want = links.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert len(got) == len(rows) and (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


@pytest.mark.parametrize("frame", ['<body class="single-post right-sidebar"><article>', '<body id="header"><article class="post comments-open">'])
def test_class_words_of_the_frame_never_empty_a_page(frame):
    page = f'<html class="no-cookie">{frame}<h1>Title</h1><p>Some text.</p><div class="sidebar">Links</div></article></body></html>'
    assert pages.main_text(page) == "Title\nSome text."
