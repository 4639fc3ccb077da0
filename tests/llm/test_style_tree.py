"""Tests for main-text extraction. The small test cases use synthetic sites and pages."""

from collections import defaultdict

import numpy as np
import pytest

from tapwatch.llm import queries
from tapwatch.llm.dom import Page
from tapwatch.llm.style_tree import StyleNode, extract_main_text, extract_page_text
from tests.compare import read_table, values
from tests.llm.brute_force import extract_article_text, random_words
from tests.llm.builders import pages

SINGLE_PAGE_CASES = {
    "references and white space": (
        "<p> a&amp;b\n\t&#x41;&lt;i&gt;&nbsp;c </p><p>&copy d",
        "a&b A<i> c\n\n© d",
    ),
    "inline markup joins": ("<p>un<b>break</b>able<br>line</p>", "unbreakable line"),
    "unclosed elements": (
        "<article><h1>T</h1><p><b>one<br><p>two<ul><li>a<li>b",
        "T\n\none\n\ntwo\n\na\n\nb",
    ),
    "scripts, styles and comments": (
        '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
        "yes",
    ),
    "a bracket in an attribute or in text": ('<p title="a>b">1 < 2</p>', "1 < 2"),
    "declared furniture": (
        "<header>site</header><nav>menu</nav><div class='cookie-notice'>ok?</div><p>text<button>Go</button></p>"
        "<form>name</form><aside>more</aside><div id=comments><article>first!</article></div><p hidden>no<footer>end",
        "text",
    ),
    "an article's own header": (
        "<p>teaser<article><header><h1>T</h1></header><p>text<footer>tags",
        "T\n\ntext",
    ),
    "a form around everything": (
        "<form><div class='has-sidebar'><h1>T</h1><p>text</div></form>",
        "T\n\ntext",
    ),
    "a list of links": (
        "<ul><li><a href=/>Home</a><li><a href=/b>Shop</a></ul><p>see <a href=/>it</a> now",
        "see it now",
    ),
    "teasers beside the article": (
        "<main><article><h1>T</h1><p>x</article><article>other story</article>",
        "T\n\nx",
    ),
    "nothing but furniture": (
        "<nav>menu</nav><div class=ad>buy</div><article></article>",
        "",
    ),
    "very deep nesting": ("<div>" * 5_000 + "deep", "deep"),
    "an endless reference": (
        "<p>a&#" + "9" * 5_000 + ";b&#" + "0" * 5_000 + "65;",
        "a�bA",
    ),
}


@pytest.mark.parametrize("case", SINGLE_PAGE_CASES)
def test_extracts_page_text_without_site_statistics(case):
    html, expected = SINGLE_PAGE_CASES[case]
    assert extract_page_text(Page(0, html, {}), defaultdict(StyleNode), 0.5) == expected


def test_keeps_repeated_content_when_presentation_varies():
    page = Page(
        0, "<div class=a>the story, which is new</div><div class=b>in stock</div>", {}
    )
    for presentation, expected in (
        (0.0, "the story, which is new"),
        (0.9, "the story, which is new\n\nin stock"),
    ):
        nodes = defaultdict(
            StyleNode, {page.boxes[2].node: StyleNode(30, presentation, content=0.1)}
        )
        assert extract_page_text(page, nodes, 0.5) == expected


def test_removes_site_boilerplate_without_markup_hints(spark):
    rng = np.random.default_rng(0)
    notice = "Our newsroom is independent and lives on the gifts of its readers"

    def render_html(story, day):
        return f"<div>Welcome, today is day {day}</div><div><p>{story}</p><div class=q>{notice}</div></div><div>Imprint"

    stories = [" ".join(random_words(8, rng)) for _ in range(9)]
    long_story = " ".join(random_words(50_000, rng))
    rows = [
        (n, f"https://News.test:80/{n}", render_html(story, n), story)
        for n, story in enumerate(stories)
    ]
    full_text = "\n\n".join(["Welcome, today is day 1", stories[1], notice, "Imprint"])
    rows += [
        rows[0],
        (None, "http://news.test/long", render_html(long_story, 0), long_story),
        (10, "http://news.test/bare", render_html("", 3), ""),
        *(
            (11 + i, "http://mirror.test/", render_html(stories[1], 1), full_text)
            for i in range(3)
        ),
        (20, None, render_html(stories[1], 1), full_text),
        (21, "http://news.test/null", None, ""),
        (22, "no host", "", ""),
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert sorted(values(result_df, "page_id", "text", "site"), key=str) == sorted(
        ((r[0], r[3], "extra") for r in rows), key=str
    )


def test_corpus_page_texts_match_reference_articles(spark, data_dir):
    articles = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_table(data_dir, "pages").to_pylist()
    ]
    actual = values(queries.page_texts(spark, data_dir), "page_id", "text", "n_chars")
    assert actual == sorted((page_id, text, len(text)) for page_id, text in articles)


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
