"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import random

import pytest

from lotbook.llm.html_blocks import parse_blocks
from lotbook.llm.html_extraction import extract_main_text
from tests.llm.corpus import random_text, table, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SHARED_LINE = "A line that quite a few of the articles on this host have in common."


def extract_texts(spark, pages, **options):
    rows = [(n, f"https://news.example.org/{n}", html) for n, html in enumerate(pages)]
    extracted = extract_main_text(table(spark, rows, PAGES_SCHEMA), **options).collect()
    return [row.text for row in sorted(extracted)]


def make_articles(count):
    rng = random.Random(8)
    return [
        [random_text(rng, 40), *[SHARED_LINE] * (n % 3 == 0), random_text(rng, 3)]
        for n in range(count)
    ]


def to_html_paragraphs(article):
    return "".join(f"<p>{paragraph}</p>" for paragraph in article)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        ("x &amp;lt; &#233;&#x41;&nbsp;&copy; 1 < 2", ["x &lt; éA © 1 < 2"]),
        (
            '<title>t</title><SCRIPT>var s="</p>";</SCRIPT><style>p{}</style>shown',
            ["shown"],
        ),
        (
            "<!-- <p>no</p> --><div title='a > b' id=it's>yes</div><!-- never closed",
            ["yes"],
        ),
        ("<ul><li>one<li>two</ul></div></p>three<a href='x", ["one", "two", "three"]),
        (
            f"&#{'9' * 5000}; &#xD800;",
            ["\N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}"],
        ),
        ("<div>" * 5000 + "deep" + "<" * 5000, ["deep" + "<" * 5000]),
    ],
    ids=[
        "inline",
        "references",
        "unshown",
        "comments",
        "unbalanced",
        "no_characters",
        "deep",
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [block.text for block in parse_blocks(html, {})] == blocks


@pytest.mark.parametrize("shard_bytes", [8 << 20, 30_000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    offers = [f"Offer {n}: " + random_text(random.Random(n), 10) for n in range(3)]
    pages = [
        f"""<div><div>Home</div><div>World</div></div><div><p>We use cookies to keep you signed in,
        and by going on you agree.</p></div><div>{to_html_paragraphs(article)}</div>
        <div class=k>{offers[n % 3]}</div>
        <div>This page is printed and published by the Example Trust, as its number {n}</div>"""
        for n, article in enumerate(make_articles(90))
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == list(
        map(" ".join, make_articles(90))
    )


def test_keeps_unique_blocks_on_flat_page(spark):
    stories = [article[:1] for article in make_articles(3)]
    pages = [to_html_paragraphs(["Welcome", *story, SHARED_LINE]) for story in stories]
    assert extract_texts(spark, pages) == [story for (story,) in stories]


def test_detects_block_shared_by_two_pages_across_shards(spark):
    stories = [article[0] for article in make_articles(40)]
    shared_blocks = [[f"Offer {n // 2}", f"{n // 2} " * 9] for n in range(40)]
    pages = [
        to_html_paragraphs([story, *blocks])
        for story, blocks in zip(stories, shared_blocks)
    ]
    assert extract_texts(spark, pages, shard_bytes=1000) == stories


@pytest.mark.parametrize("min_pages", [2, 3])
def test_detects_partially_repeated_block_across_shards(spark, min_pages):
    stories = [article[0] for article in make_articles(24 + min_pages - 1)]
    notices = [
        f"{random_text(random.Random(100 + n // min_pages), 14)} {n}"
        for n in range(len(stories))
    ]
    # The last notice is one page short of min_pages, and a duplicate page does not count toward it.
    pages = [to_html_paragraphs(page) for page in zip(stories, notices)]
    expected = stories[:24] + [
        " ".join(page) for page in zip(stories[24:], notices[24:])
    ]
    for shard_bytes in (8 << 20, 4000, 300):
        options = {"min_pages": min_pages, "shard_bytes": shard_bytes}
        assert extract_texts(spark, [*pages, pages[-1], None], **options) == [
            *expected,
            expected[-1],
            "",
        ]


def test_handles_sharded_host_with_no_blocks(spark):
    assert extract_texts(spark, [None, "", "<p>"], shard_bytes=100) == [""] * 3


@pytest.mark.parametrize("shard_bytes", [8 << 20, 300])
def test_keeps_repeated_quote_in_mostly_unique_slot(spark, shard_bytes):
    quotes = [SHARED_LINE] * 2 + [
        random_text(random.Random(100 + n), 12) for n in range(6)
    ]
    parts = [(article[0], quote) for article, quote in zip(make_articles(8), quotes)]
    pages = [
        f"<article><p>{story}<blockquote class=q>{quote}" for story, quote in parts
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == list(
        map(" ".join, parts)
    )


@pytest.mark.parametrize("shard_bytes", [8 << 20, 300])
def test_drops_unique_block_in_mostly_repeated_slot(spark, shard_bytes):
    offers = [SHARED_LINE] * 8 + [
        random_text(random.Random(100 + n), 12) for n in range(2)
    ]
    stories = [article[0] for article in make_articles(10)]
    pages = [
        f"<div><p>{story}</div><div class=k>{offer}"
        for story, offer in zip(stories, offers)
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == stories


def test_extracts_same_class_paragraphs_without_container(spark):
    pages = [
        "<div class='wrap has-sidebar'><div class=x>Welcome</div>"
        + "".join(f"<div class=y>{paragraph}</div>" for paragraph in article)
        for article in make_articles(9)
    ]
    assert extract_texts(spark, pages) == list(map(" ".join, make_articles(9)))


def test_removes_boilerplate_but_keeps_quotes_in_article_element(spark):
    rng = random.Random(9)
    pages = [
        f"""<body class="has-sidebar"><header>{random_text(rng, 4)}</header><nav>{random_text(rng, 4)}</nav>
        <main><article><header><h1>News</h1></header>{to_html_paragraphs(article)}
        <div class=z>Send this to a friend</div><div class="AdSlot">{random_text(rng, 9)}</div>
        <form>{random_text(rng, 4)}</form><p hidden>{random_text(rng, 4)}</p></article>
        <section id=comments><article>{random_text(rng, 90)}</article></section></main>
        <aside>{random_text(rng, 20)}</aside><div>{random_text(rng, 20)}</div>
        <footer>{random_text(rng, 4)}</footer>"""
        for article in make_articles(12)
    ]
    assert extract_texts(spark, pages) == [
        " ".join(["News", *article]) for article in make_articles(12)
    ]


def test_preserves_text_for_duplicate_pages_other_hosts_and_edge_cases(spark):
    long_text = random_text(random.Random(10), 100_000)
    rows = [
        (1, "http://a.example/1", SHARED_LINE),
        (1, "http://a.example/1", SHARED_LINE),
    ]
    rows += [
        (2, "http://A.example:80/2", SHARED_LINE),
        (3, "http://b.example", f"<p>{SHARED_LINE}<p>More"),
    ]
    rows += [(None, None, None), (4, "no url", ""), (5, None, "<nav>Only a menu</nav>")]
    rows += [
        (
            6,
            "http://c.example",
            f"<form><nav>Menu</nav><article>{long_text}</article></form>",
        )
    ]
    expected = [
        SHARED_LINE,
        SHARED_LINE,
        SHARED_LINE,
        f"{SHARED_LINE} More",
        "",
        "",
        "",
        long_text,
    ]
    actual = (
        extract_main_text(table(spark, rows, PAGES_SCHEMA))
        .select("page_id", "url", "text")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected)
    )


def test_handles_empty_input_and_null_html(spark):
    assert extract_texts(spark, []) == []
    assert extract_texts(spark, [None]) == [""]
