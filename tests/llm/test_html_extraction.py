"""Tests for main-text extraction on hand-written and held-out synthetic pages."""

import re
from html import unescape
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from starsift.llm.html_extraction import (
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    weights_from_counts,
)
from starsift.llm.html_tokens import LOOSE, NO_HINT, WORD
from starsift.llm.queries import read_table
from tests.llm.corpus import random_text, prose, words
from tests.support import assert_same_rows, rows_of, make_df

SCHEMA = "page_id bigint, url string, html string, text string"
PRIORS = weights_from_counts({})


def unmarked_page(seed):
    """Return the HTML and expected text of a page with generic divs and a list in its content."""
    blocks = [
        prose((seed, n), size) for n, size in enumerate([5, 40, 3, 3, 3, 3, 3, 4])
    ]
    links = "".join(f'<div><a href="/">{word}</a></div>' for word in words(seed, 2))
    items = "".join(f"<li>{block}</li>" for block in blocks[2:-1])
    content = (
        f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p><ul>{items}</ul><p>{blocks[-1]}</p>"
    )
    return f"{links}<div>{prose(seed, 9)}</div><div>{content}</div>", " ".join(blocks)


def strip_semantic_markup(html):
    return re.sub(
        r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>", r"<\1div>", html
    )


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    return fit_weights(read_table(spark, medium_dir, "pages").where("page_id % 2 = 0"))


@pytest.mark.parametrize("seed", range(20))
def test_max_sum_subarray_matches_brute_force(seed):
    scores = [ord(letter) - 101 for letter in random_text(seed, list("abcdefgh"), 15)]
    start, end, max_sum = max_sum_subarray(scores)
    sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
    assert max_sum == sum(scores[start:end]) == max([0, *sums])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<title>T</title><script>a="</p>"</script><nav><a>Home</a></nav><!-- <p>x -->'
            '<div class="ad">A long advert that has more words</div>'
            "<article><h1>Hi</h1><p><b>a\n &amp; b<br><p>c<i>d</i>.</p></article>"
            "<footer>f</footer>",
            "Hi a & b cd.",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>one</p>"
            "<aside>Read also</aside><form>Sign up</form><div id='cookieNotice'>Accept</div>"
            '<ul><li><a href="a>b">two</a><li>three</ul>'
            '<section class="comments"><article><p>First!</p></article></section></article>',
            "Title one two three",
        ),
        (
            '<form><div class="sidebar-layout"><main><p>Wrapped</main></div></form>',
            "Wrapped",
        ),
        (
            '<body class="ad"><p hidden>no</p><P>1 < 2 &lt;b&gt;&#65;&nbsp;x',
            "1 < 2 <b>A x",
        ),
        ("<p>Cut off</p></div></b><a href='x", "Cut off"),
        ("<p>Text</p><script>never closed", "Text"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<nav>Only a menu</nav>", ""),
        ("<b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_handwritten_pages(fitted, html, text):
    assert (
        extract_page_text(html, PRIORS)[0] == extract_page_text(html, fitted)[0] == text
    )


@pytest.mark.parametrize(
    "content",
    [
        '<article class="post comments-open"><h1>Title</h1><p>{}</p></article>',
        '<div class="content-sidebar-wrap"><article><header><h1>Title</h1></header><p>{}</div>',
        "<form><div>Title</div><div>{}</div><div>The end.</div></form>",
        '<article><p>{}<h2 id="related-work">Related work</h2>'
        '<section id="social-history"><p>A history.</section></article>',
        '<article><p>{}<pre>x = 1 <span class="hljs-comment"># one</span></pre></article>',
        "<h1>A longer title</h1><div>By Ann</div><p>{}<ul><li><a>A source</a></ul><p>So it ends.",
    ],
)
def test_removes_boilerplate_and_keeps_content_despite_misleading_markup(
    fitted, content
):
    content = content.format(prose("article", 300))
    filler = prose("furniture", 80)
    page = (
        f'<div id="main-nav"><p>{filler}</p></div>{content}<div class="ad"><p>{filler}</p></div>'
        f'<section class="user-comments"><article><p>{filler}</p></article></section>'
    )
    text = " ".join(re.sub("<[^>]*>", " ", content).split())
    assert (
        extract_page_text(content, fitted)[0]
        == extract_page_text(page, fitted)[0]
        == text
    )


def test_fitted_weights_beat_priors_on_held_out_pages_without_hints(
    spark, medium_dir, fitted
):
    held_out = (
        read_table(spark, medium_dir, "pages").where("page_id % 2 = 1").select("html")
    )
    cases = []
    for (page,) in rows_of(held_out):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        cases.append((strip_semantic_markup(page), " ".join(unescape(article).split())))

    def accuracy(weights):
        return sum(
            extract_page_text(page, weights)[0] == text for page, text in cases
        ) / len(cases)

    assert accuracy(fitted) >= 0.99 and accuracy(PRIORS) < 0.5


def test_fitting_on_labelled_pages_corrects_priors(spark):
    labelled = make_df(spark, SCHEMA, [(n, "u", *unmarked_page(n)) for n in range(60)])
    weights = fit_weights(labelled.coalesce(2), main_text="text")
    assert weights[WORD, LOOSE, NO_HINT] < PRIORS[WORD, LOOSE, NO_HINT]
    for (kind, _, _), weight in weights.items():
        assert (weight > 0) == (kind == WORD)
    for html, text in map(unmarked_page, range(60, 80)):
        assert (
            extract_page_text(html, weights)[0]
            == text
            != extract_page_text(html, PRIORS)[0]
        )


def test_extracts_text_from_edge_case_rows(spark):
    body = prose(1, 100_000)
    rows = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (3, "u", f"<article>{body}</article>x", body),
    ]
    rows += [(4, "u", "plain  words", "plain words")] * 2
    conflicting_columns = {name: lit(1) for name in ("main_text", "score")}
    pages = make_df(spark, SCHEMA, rows).coalesce(2).withColumns(conflicting_columns)
    assert_same_rows(
        extract_main_text(pages, fit_weights(pages)).drop("score"),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_empty_input_returns_priors_and_no_rows(spark):
    pages = make_df(spark, SCHEMA, [])
    assert fit_weights(pages) == PRIORS
    assert rows_of(extract_main_text(pages, PRIORS)) == []
