# The pages in this file are synthetic test data, and some are intentionally malformed.

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from headrace.llm import queries
from headrace.llm.pages import deduce_templates, extract_main_text
from headrace.llm.pages.templates import Template
from tests.comparison import assert_rows_equal
from tests.llm.conftest import random_prose, with_colliding_columns


@pytest.fixture
def extract(frame):
    def run(pages: list[tuple[str | None, str | None]], ids=()):
        rows = [
            (page_id, *page) for page_id, page in zip(ids or range(len(pages)), pages)
        ]
        pages_df = with_colliding_columns(
            frame("page_id long, url string, html string", rows).repartition(3)
        )
        return extract_main_text(pages_df, deduce_templates(pages_df)).select(
            "page_id", "text"
        )

    return run


def test_main_texts_query_returns_article_blocks(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert_rows_equal(queries.main_texts(spark, sample_dir), expected)


def test_template_finds_article_without_semantic_markup(extract):
    """Every fifth article is shorter than its comments, so using that page alone would select the wrong content."""
    pages, expected = [], []
    for page_id in range(20):
        blocks = [
            random_prose(4 if page_id % 5 == 0 else 90, 10 * page_id + i)
            for i in range(2 + page_id % 3)
        ]
        comments = (
            random_prose(12, 999 + 10 * page_id + i)
            for i in range(1 + (page_id + 2) % 3)
        )
        comments_html = "".join(
            f"<div class='r'>{comment}</div>" for comment in comments
        )
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        html = f"""<div class=a>The Daily Example</div><div class=b>{random_prose(6, -page_id - 500)}</div>
            <div class=c><h2>{blocks[0]}</h2>{body}<p>Please support our work.</p></div><div class=d>{comments_html}</div>"""
        pages.append((f"https://News.example:8080/{page_id}", html))
        expected.append("\n\n".join(blocks))
    assert_rows_equal(extract(pages), enumerate(expected))


def test_duplicates_revisions_and_shared_passages_are_not_treated_as_boilerplate(
    extract,
):
    story = random_prose(60, 1)
    articles_by_host = {
        "copies": [[story]] * 9 + [[random_prose(60, 2)]],
        "versions": [[story, f"Update {i}"] for i in range(8)],
        "quoting": [
            [random_prose(60, i), *["A much quoted line."] * (i % 2)] for i in range(12)
        ],
    }
    rows = [
        (host, blocks) for host, pages in articles_by_host.items() for blocks in pages
    ]
    pages = [
        (f"//{host}/", "<nav>Home</nav><article><p>" + "<p>".join(blocks))
        for host, blocks in rows
    ]
    assert_rows_equal(
        extract(pages), enumerate("\n\n".join(blocks) for _, blocks in rows)
    )


def test_handles_standalone_malformed_and_long_pages(extract):
    cases = {
        None: "",
        "": "",
        "﻿just  text &amp;lt; 1 < 2": "just text &lt; 1 < 2",
        "<nav>only a menu</nav><script>never closed <p>x": "",
        "<p>un<b>bro</b>ken<br>line&nbsp;&#233;": "unbroken line é",
        "<p>first<p title='a>b'>next<!-- <p>no --></p>tail<a href=": "first\n\nnext\n\ntail",
        """<header>Site</header><main><article><header><h1>Title</h1></header><div class="share-bar">Share</div>
           <p>See <a href=/x>this</a><span hidden>not <span>this</span> either</span>.<ul><li>one<li>two</ul>
           <aside>More</aside><form><label>Mail</label><button>Go</button></form><table><tr><td>a<td>b</table></article>
           <section id="comments"><article>First!</article></section></main><div class="cookieNotice">OK?</div>
        """: "Title\n\nSee this.\n\none\n\ntwo\n\na\n\nb",
        "<body class='sidebar'><form><div class='has-sidebar'><p>All in a form</p></div></form>": "All in a form",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<article>" + "<p>word " * 50_000: "\n\n".join(["word"] * 50_000),
        "<" * 50_000 + "<a " * 50_000: "<" * 50_000,
    }
    urls = [
        None,
        "",
        "no url",
        *(f"http://host{i}.example/" for i in range(len(cases))),
    ]
    assert_rows_equal(extract(list(zip(urls, cases))), enumerate(cases.values()))


def test_handles_empty_input_and_duplicate_rows(extract):
    assert extract([]).isEmpty()
    assert_rows_equal(
        extract([("//a/", "<p>x")] * 3, ids=[1, 1, None]),
        [(1, "x"), (1, "x"), (None, "x")],
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    template = Template('{"members": [[1, 10, 9], [2, 10, 9], [3, 20, 5], [4, 20, 5]]}')

    def get_valid_classes(*tokens: int) -> set[int]:
        return {
            class_id for class_id, order in template.orders(tokens) if order is not None
        }

    assert get_valid_classes(1, 3, 4, 3, 4, 2) == {10, 20}
    assert get_valid_classes(1, 3, 4, 4, 3, 2) == get_valid_classes(1, 3, 2, 4) == {10}
    assert template.slots([-1, 1, -2, 3, -3, 4, -4, 2]) == [
        0,
        None,
        1,
        None,
        3,
        None,
        1,
        None,
    ]
