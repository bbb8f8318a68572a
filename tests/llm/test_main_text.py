"""Tests for main-text extraction on synthetic sites."""

import html
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_replace

from tests.llm.plans import get_shuffle_columns
from tests.llm.samples import (
    add_conflicting_columns,
    conflicting_columns_unchanged,
    generate_words,
)
from tests.rows import create_df, collect_tuples
from trackframe.llm import main_text, queries
from trackframe.llm.kernels.style_tree import outline
from trackframe.llm.main_text import extract_main_text

SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    df = create_df(
        spark, SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        text for _, text in collect_tuples(extract_main_text(df), "page_id", "text")
    ]


def article(seed: int) -> list[str]:
    return [
        " ".join(generate_words(12, 10 * seed + i)) for i in range(1 + seed % 4)
    ] + ["Thanks for reading."]


def make_unlabelled_page(seed: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    notice = "<div>We are closed on Mondays.</div>" if seed % 2 else ""
    body = "".join(f"<p>{block}</p>" for block in article(seed))
    boilerplate = "The same long story of this site. " * 20
    return f"<body>{notice}<div>Bird News</div><div><div>{body}</div><div>{boilerplate}<div>{seed}</div></div></div>"


def test_entropy_removes_boilerplate_without_markup_hints(spark, as_if_huge):
    seeds = [*range(24), *[3] * 12]
    pages = [
        (f"https://Birds.example:80/{i}", make_unlabelled_page(seed))
        for i, seed in enumerate(seeds)
    ]
    *texts, single_page_text = extract_texts(
        spark, [*pages, ("https://other.example/", make_unlabelled_page(0))]
    )
    assert texts == ["\n".join(article(seed)) for seed in seeds]
    assert single_page_text.startswith("Bird News\n")


# Maps each layout name to (HTML template, expected text). Each layout uses a separate host. {t} is the page title,
# {a} to {c} are its paragraphs, and {x} and {y} are other text unique to the page.
LAYOUTS = {
    "a-wrapper-named-like-furniture": (
        '<div>Bird News</div><div class="content-sidebar-wrap"><h2>{t}</h2><p>{a}<p>{b}</div>',
        "{t}|{a}|{b}",
    ),
    "an-article-in-a-sidebar": (
        '<div>Bird News</div><aside class="sidebar"><p>{a}<p>{b}</aside>',
        "{a}|{b}",
    ),
    "a-body-with-a-modifier": (
        '<main><h1>{t}</h1><div class="post-body share-enabled"><p>{a}</div></main>',
        "{t}|{a}",
    ),
    "sections-named-after-their-titles": (
        '<article><h1>{t}</h1><p>{a} {a}<section id="social-behaviour"><h2>Social behaviour</h2><p>{b}</section>'
        '<h2 id="related-work">Related work</h2><p>{c}<section id="discussion"><h2>Discussion</h2><p>{x}</section>',
        "{t}|{a} {a}|Social behaviour|{b}|Related work|{c}|Discussion|{x}",
    ),
    "bare-paragraphs": (
        "<p>Bird News<h1>{t}</h1><p>{a}<p>Advertisement<p>{b}<p>Est. 1999",
        "{t}|{a}|{b}",
    ),
    "all-in-one-box": (
        "<nav>Home</nav><div><h1>Bird News</h1><h2>{t}</h2><p>{a}<p>Est. 1999</div>",
        "{t}|{a}",
    ),
    "a-notice-that-closes-the-article": (
        "<nav>Home</nav><article><h1>{t}</h1><p>{a}<p>&copy; Bird News",
        "{t}|{a}",
    ),
    **{
        f"{n}-like-siblings": (
            "".join(
                f"<div>Box {i}</div>" if i != 2 else "<div><p>{a}<p>{b}</div>"
                for i in range(n)
            ),
            "{a}|{b}",
        )
        for n in (6, 7, 50)
    },
    "siblings-that-come-and-go": (
        "{notices}<div>Bird News</div><div>{a}</div><div>{b}</div><div>End</div>",
        "{a}|{b}",
    ),
    "hidden-and-drawn-inline": (
        '<p>{a}<span hidden>no <span>nor</span> this</span> <svg><text>1</text></svg>and <span class="ad">{x}</span>'
        '<input hidden><svg/>{b}<p>{c}<b style="display: none">unclosed<p>{y}',
        "{a} and {b}|{c}|{y}",
    ),
    "named-comments-longer-than-the-article": (
        '<div><h1>{t}</h1><p>{a}</p><div class="discussion"><p>{x} {x}<p>{y} {y}</div></div>',
        "{t}|{a}",
    ),
    "unnamed-comments": (
        "<div><h1>{t}</h1><p>{a}<p>{b}<p>{c}</div>"
        '<div class="k"><div class="m">{x}</div><div class="m">{y}</div></div>',
        "{t}|{a}|{b}|{c}",
    ),
    "long-comments-under-a-heading": (
        "<main><h1>{t}</h1><p>{a}<section><h2>2 responses</h2><p>{x} {x}<p>{y} {y}</section></main>",
        "{t}|{a}",
    ),
    "long-comments-to-reply-to": (
        "<div><h1>{t}</h1><p>{a}</div><div><p>{x} {c}<p><a>Reply</a></div><div><p>{y}<p><a>Reply</a></div>",
        "{t}|{a}",
    ),
    "a-lead-before-the-marked-article": (
        '<div class="hero"><h1>{t}</h1><p>{c}</div><article><p>{a}<p>{b}</article><div>{x}</div>',
        "{t}|{c}|{a}|{b}",
    ),
    "unnamed-breadcrumbs": (
        "<div><a>Home</a> &gt; {t}</div><div><h1>{t}</h1><p>{a}</div>",
        "{t}|{a}",
    ),
    "a-title-alone": (
        "<nav>Home</nav><article><h1>{t}</h1></article><footer>{x}</footer>",
        "{t}",
    ),
    "one-article-on-every-page": (
        '<div class="ad">{x}</div><article><h1>Crows</h1><p>Caw.</article>',
        "Crows|Caw.",
    ),
    "unnamed-adverts-that-rotate": (
        "<div><h1>{t}</h1><p>{a}</p><div>{advert}</div><p>{b}</div>",
        "{t}|{a}|{b}",
    ),
    "an-article-in-several-boxes": (
        '<header><h1>{t}</h1><p>Bird News</header><div class="one"><p>{a}<p>{b}</div><div class="two"><p>{c}</div>',
        "{t}|{a}|{b}|{c}",
    ),
    "tables-and-references": (
        "<article><h1>{t}</h1><p>{a}<table><tr><th>Site<tr><td>{b}</table>"
        "<ul><li><a>{c}</a><li><a>{x}</a><li><a>{y}</a></ul><ul><li><a>Print</a><li><a>Mail</a><li><a>Top</a></ul>",
        "{t}|{a}|Site|{b}|{c}|{x}|{y}",
    ),
}


def render_layout(layout: str, page: int) -> str:
    fields = {
        name: " ".join(generate_words(3 if name == "t" else 14, 10 * page + i))
        for i, name in enumerate("tabcxy")
    }
    notices = "".join(f"<div>Notice {i}</div>" for i in range(page % 4 * 3))
    return layout.format(
        **fields, notices=notices, advert=f"Buy seed mix number {page % 5} today"
    )


@pytest.fixture(scope="module")
def layout_texts(spark) -> dict[str, list[str]]:
    pages = [
        (f"https://{name}.example/", render_layout(LAYOUTS[name][0], page))
        for name in LAYOUTS
        for page in range(30)
    ]
    texts = extract_texts(spark, pages)
    return {name: texts[30 * i :][:30] for i, name in enumerate(LAYOUTS)}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_only_article_text(layout_texts, name):
    assert layout_texts[name] == [
        render_layout(LAYOUTS[name][1], page).replace("|", "\n") for page in range(30)
    ]


def test_site_tree_matches_python_reference(spark, as_if_huge):
    hosts = ["hot" if seed % 3 else f"host{seed % 4}" for seed in range(240)]
    sources = [
        f"{host}\n{make_unlabelled_page(seed % 200)}" for seed, host in enumerate(hosts)
    ]
    outlines = pa.table(
        outline(pa.array(sources)), ["digest", "nodes", "blocks", "lines"]
    )
    pages = list(dict(zip(sources, outlines.to_pylist())).values())
    block_counts = Counter(
        key for page in pages for key in {block["key"] for block in page["blocks"]}
    )
    styles = defaultdict(Counter)
    text_stats = defaultdict(list)
    for page in pages:
        for i, node in enumerate(page["nodes"]):
            styles[node["key"]][node["style"]] += 1
            if node_blocks := [
                (block["chars"], block_counts[block["key"]])
                for block in page["blocks"]
                if block["node"] == i
            ]:
                text_stats[node["key"]].append(
                    (
                        sum(chars / n for chars, n in node_blocks),
                        min(n for _, n in node_blocks),
                    )
                )
    expected = {
        key: (total, None, None, None, None)
        for key, total in block_counts.items()
        if total > 1
    }
    for key, counts in styles.items():
        total, content_score = counts.total(), math.prod(
            n ** (-1 / len(text_stats[key])) for _, n in text_stats[key]
        )
        entropy = (
            -sum(n / total * math.log(n / total, total) for n in counts.values())
            if total > 1
            else 1
        )
        expected[key] = (
            total,
            len(counts),
            entropy,
            content_score,
            sum(weighted_chars for weighted_chars, _ in text_stats[key]) / total,
        )
    result = collect_tuples(main_text.build_site_tree(spark.createDataFrame(outlines)))
    assert {
        key: pytest.approx(tuple(stats), abs=1e-6) for key, *stats in result
    } == expected


def test_no_text_is_shuffled(spark, as_if_huge):
    rows = [
        (seed, "https://a.example/", make_unlabelled_page(seed)) for seed in range(4000)
    ]
    result = extract_main_text(create_df(spark, SCHEMA, rows))
    assert [row.text for row in sorted(result.collect())] == [
        "\n".join(article(seed)) for seed in range(4000)
    ]
    assert get_shuffle_columns(result) and not get_shuffle_columns(
        result, holding="string"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_pages_yield_same_text_without_semantic_markup(spark, data_dir, scale):
    pages = spark.read.parquet(str(data_dir / scale / "pages.parquet"))
    pages = pages.selectExpr(
        "*", "count(*) OVER (PARTITION BY split(url, '/')[2]) AS n_pages"
    ).filter("n_pages >= 25")
    stripped = pages
    for pattern, replacement in {
        "<(/?)(nav|article|footer|div)[^>]*>": "<$1div>",
        "</?a( [^>]*)?>": "",
        "h1>": "p>",
    }.items():
        stripped = stripped.withColumn(
            "html", regexp_replace("html", pattern, replacement)
        )
    assert (
        collect_tuples(extract_main_text(stripped))
        == collect_tuples(extract_main_text(pages))
        != []
    )


def test_single_page_extraction_uses_markup_hints(spark):
    page = """<!DOCTYPE html><html><head><title>Title</title><style>p {}</style><script>x = "</p>"</script></head>
    <body><form class="has-sidebar"><header><h2>Site</h2></header><div id="cookieNotice">We use cookies</div>
    <ul><li><a href="/a>b">One</a><li><a href=/2>Two</a><li><a>Three</a></ul>
    <article><header><h1>Crows &amp; rooks</h1></header><!-- <p>hidden</p> -->
    <p>They  <b>roo</b>st\n&#116;ogether, 1 < 2.<p>First line<br>second line<div class="ad-slot">Buy seed</div>
    <ul><li>Elm<li>Oak</ul><table><tr><th>Year<tr><td>2021</table><p hidden>Draft</p></article>
    <section class="comments"><article><p>Lovely birds!</p></article></section>
    <div>Win a prize today</div><aside>More</aside><footer>&copy; Site</footer></form>"""
    assert extract_texts(spark, [("https://a.example/", page)]) == [
        "Crows & rooks\nThey roost together, 1 < 2.\nFirst line\nsecond line\nElm\nOak\nYear\n2021"
    ]


def test_edge_case_pages(spark):
    long_page_words = generate_words(200_000, seed=1)
    cases = [
        (("https://a.example/", None), ""),
        (("https://a.example/", ""), ""),
        (("https://b.example/", "<nav>Home</nav><footer>End</footer>"), ""),
        (
            (
                "https://f.example/",
                '<div class="post tag-cookies with-sidebar">Oat cookies</div>',
            ),
            "Oat cookies",
        ),
        (
            (
                "https://g.example/",
                '<header><h1>Site</h1></header><div class="sidebar"><h2>Jay</h2>Blue',
            ),
            "Jay\nBlue",
        ),
        ((None, "just text"), "just text"),
        (("not a url", "<p>cut off</p><a href='"), "cut off"),
        (("https://c.example/", "<div>" * 3000 + "deep" + "</span>" * 10), "deep"),
        (
            ("https://d.example/", "<p>" + "<p>".join(long_page_words)),
            "\n".join(long_page_words),
        ),
        (("https://e.example/1", "<p>the same page</p>"), "the same page"),
        (("https://e.example/1", "<p>the same page</p>"), "the same page"),
    ]
    assert extract_texts(spark, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    pages = add_conflicting_columns(
        create_df(spark, SCHEMA, [(None, None, "<p>new")])
    ).selectExpr("*", "'old' AS text")
    result = extract_main_text(pages)
    assert collect_tuples(result, "text") == [
        ("new",)
    ] and conflicting_columns_unchanged(result)
    assert extract_main_text(create_df(spark, SCHEMA, [])).collect() == []


def test_job_extracts_article_from_each_page(spark, corpus_dir):
    expected = []
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|b|br|h1)>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_tuples(queries.page_texts(spark, corpus_dir)) == expected
