from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, row_multiset, create_df
from tests.llm.texts import collect_by_id, paragraph, make_sentence
from tests.sessions import session_settings
from tidemark.llm.boilerplate import BoilerplateRule
from tidemark.llm.main_text import extract_main_text, extract_host
from tidemark.llm.suffix_array import count_pages_sharing_substring

SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(page_id: int, article: str) -> str:
    """Build an HTML page with one of five adverts and no semantic markup identifying the article."""
    menu = "".join(
        f"<li>{item}</li>"
        for item in ("Home", "World news", "Sport", "About us", "Contact")
    )
    advert = make_sentence(("advert", page_id % 5), 12)
    return f"<ul>{menu}</ul><div class=x1>{advert}</div><div><p>{article}</p></div><div>{make_sentence('imprint')}</div>"


def texts(*htmls: str) -> list[str]:
    return [text for text, _, _ in BoilerplateRule().extract(list(htmls))]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=5), st.integers(1, 6))
def test_suffix_array_counts_match_brute_force_search(pages, length):
    def brute_force_count(page: str, pos: int) -> int:
        windows = [
            page[start : start + length]
            for start in range(max(0, pos - length + 1), pos + 1)
        ]
        return max(
            [
                1,
                *(
                    sum(window in other for other in pages)
                    for window in windows
                    if len(window) == length
                ),
            ]
        )

    tokens = [
        token
        for page_id, page in enumerate(pages)
        for token in [*page.encode(), 1000 + page_id]
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    expected = [
        count
        for page in pages
        for count in [*(brute_force_count(page, pos) for pos in range(len(page))), 1]
    ]
    assert (
        count_pages_sharing_substring(
            np.array(tokens), np.array(page_ids), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_pages", [1000, 70], ids=["whole host", "shards"])
def test_removes_repeated_boilerplate_per_host_without_markup_hints(shard_pages):
    articles = {page_id: paragraph(page_id) for page_id in range(200)}
    rows = [
        (
            page_id,
            f"https://www.example.com/{page_id}",
            make_non_semantic_page(page_id, text),
        )
        for page_id, text in articles.items()
    ]
    other_host_row = (
        999,
        "https://example.org/",
        f"<div>{make_sentence('imprint')}</div>",
    )
    result = extract_main_text(
        create_df(SCHEMA, *rows, other_host_row), shard_pages=shard_pages
    )
    assert collect_by_id(result, "text", "page_id") == articles | {
        999: make_sentence("imprint")
    }
    assert result.filter("marked_words > 0").isEmpty()


def test_sharded_extraction_matches_unsharded():
    notice = f"<div class=x2>{make_sentence('notice', 15)}</div>"
    htmls = [
        make_non_semantic_page(i, paragraph(i)).replace(
            "</ul>", "</ul>" + notice * (i < 3)
        )
        for i in range(30)
    ]
    htmls += [htmls[5]] * 40 + ["", f"<h1>Title</h1><article>{paragraph(7)}</article>"]
    pages = create_df(
        SCHEMA, *((i, "https://example.com/", html) for i, html in enumerate(htmls))
    )
    result = extract_main_text(
        pages.withColumn("body", F.expr("timestamp'2024-01-01'")), shard_pages=2
    )
    expected = BoilerplateRule().extract(htmls)
    assert [extracted.text for extracted in expected[:3]] == [
        paragraph(i) for i in range(3)
    ]
    assert_rows_equal(
        result.drop("url", "body"),
        *((i, *extracted) for i, extracted in enumerate(expected)),
    )


@pytest.mark.parametrize("min_tokens, large_types", [(1, "false"), (3, "true")])
def test_large_hosts_are_counted_independently_with_short_or_empty_pages(
    spark, min_tokens, large_types
):
    def make_page(seed: int) -> str:
        return make_sentence(("lead", seed % 7), seed % 5) + make_non_semantic_page(
            seed, f"Zoë 文字 {make_sentence(seed % 23, seed % 9)}"
        )

    rule = BoilerplateRule(min_tokens)
    pages_by_host = {
        "a.example": [make_page(i) for i in range(40)],
        "b.example": [make_page(i % 6) for i in range(12)],
        "c.example": [f"own{i} more{i} notice" for i in range(9)],
        "d.example": ["", "<br>"] * 4 + ["word"],
    }
    rows = [
        (f"{host}/{i}", host, html)
        for host, htmls in pages_by_host.items()
        for i, html in enumerate(htmls)
    ]
    expected = [
        extracted
        for htmls in pages_by_host.values()
        for extracted in rule.extract(htmls)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_types}
    ):
        result = extract_main_text(
            create_df("page_id string, url string, html string", *rows),
            rule,
            shard_pages=3,
        )
        assert_rows_equal(
            result.drop("url"),
            *((row[0], *extracted) for row, extracted in zip(rows, expected)),
        )


def test_large_host_shuffles_are_smaller_than_input_html(monkeypatch):
    articles = {
        page_id: " ".join(paragraph((page_id, i)) for i in range(12))
        for page_id in range(160)
    }
    rows = [
        (page_id, "https://example.com/", make_non_semantic_page(page_id, text))
        for page_id, text in articles.items()
    ]
    pages = create_df(SCHEMA, *rows)
    shuffle_sizes = []
    original_repartition = type(pages).repartition

    def repartition_spy(df, *args):
        lengths = [
            F.octet_length(name)
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        shuffle_sizes.append(df.agg(F.sum(sum(lengths))).first()[0] or 0)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(pages), "repartition", repartition_spy)
    assert (
        collect_by_id(extract_main_text(pages, shard_pages=8), "text", "page_id")
        == articles
    )
    assert 0 < max(shuffle_sizes) < 0.75 * sum(len(html) for _, _, html in rows)


def test_preserves_quotations_and_republished_articles():
    articles = [paragraph(i) for i in range(12)]
    article_with_quote = f"{make_sentence('quoting')} {articles[2][:200]}".strip()
    articles += [
        articles[0],
        f"{articles[1]} {make_sentence('update')}",
        article_with_quote,
    ]
    assert (
        texts(*(make_non_semantic_page(i, text) for i, text in enumerate(articles)))
        == articles
    )


def test_removes_repeated_notice_from_middle_of_article_block():
    pages = [
        f"<article>{paragraph(i)} {make_sentence('notice', 15)} {make_sentence(i)}</article>"
        for i in range(4)
    ]
    assert texts(*pages) == [f"{paragraph(i)} {make_sentence(i)}" for i in range(4)]


def test_removes_unlabelled_comments_teasers_and_rotating_inline_adverts():
    def make_page(seed: int) -> str:
        body = f"<p>{paragraph(seed)}</p><div class=q>{make_sentence(('advert', seed % 4), 12)}</div><p>{make_sentence(seed)}</p>"
        comments = "".join(
            f"<div><p>{make_sentence((seed, 'reader', n))}</p></div>"
            for n in range(9 if seed == 3 else 2)
        )
        teaser = f"<div class=t>{make_sentence(('teaser', seed))}</div>"
        return (
            f"{teaser}<h1>No. {seed}</h1><div class=u>{body}</div><div>{comments}</div>"
        )

    assert texts(*map(make_page, range(12))) == [
        f"No. {i} {paragraph(i)} {make_sentence(i)}" for i in range(12)
    ]


def test_prefix_shared_by_three_article_elements_is_not_boilerplate():
    articles = [f"{make_sentence('opening', 15)} {paragraph(i)}" for i in range(3)]
    assert (
        texts(*(f"<article><p>{text}</p></article>" for text in articles)) == articles
    )


def test_preserves_article_duplicated_on_every_page_of_host():
    article = paragraph("only story")
    assert texts(*[f"<p>{article}</p>"] * 5) == [article] * 5
    assert texts(*(f"<article>{article} {i}</article>" for i in range(5))) == [
        f"{article} {i}" for i in range(5)
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>A &amp;amp; B&#233;&nbsp;&lt;i&gt;\n\tun<b>bro</b>ken<br>line<p>end",
            "A &amp; Bé <i> unbroken line end",
        ),
        (
            "<title>t</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- <p>c --></p><p hidden>d</p>",
            "ab",
        ),
        (
            "<header>site</header><nav>menu</nav><p>text</p><aside>s</aside><form>f</form><footer>end</footer>",
            "text",
        ),
        (
            "<div id=cookieBar>c</div><p class=read>text <span class=ad>buy</span></p><ol class=comment-list>hi",
            "text",
        ),
        ("<body class=sidebar><div class=has-sidebar><p>text</p></div></body>", "text"),
        ("<div class=sidebar-layout><main><p>text</p></main><p>side</p></div>", "text"),
        ("<form><h1>Title</h1><p>text</p><nav>menu</nav></form>", "Title text"),
        (
            "<div class=sidebar-wrap><h1>Title</h1><p>the text</p></div><footer>end</footer>",
            "Title the text",
        ),
        (
            "<h1>Title</h1><article><header>By me</header><a>one two</a></article><p>other</p>",
            "Title By me one two",
        ),
        ("<p><a>Home</a> <a>Next</a></p><p>see <a>this</a></p>", "see this"),
        ("</div></p><![bogus[ x ]]>1 < 2<div><b>open", "1 < 2 open"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_text_using_markup_only(html, text):
    assert texts(html) == [text]


def test_preserves_pages_with_missing_id_url_or_html():
    pages = create_df(
        SCHEMA, (None, None, None), (1, "no url", ""), *[(2, None, "<p>text</p>")] * 2
    )
    result = extract_main_text(pages)
    assert_rows_equal(
        result,
        (None, None, "", 0, 0),
        (1, "no url", "", 0, 0),
        *[(2, None, "text", 0, 0)] * 2,
    )


def test_heavily_duplicated_page_does_not_cause_shard_skew(any_scale):
    class SizeCheckingRule(BoilerplateRule):
        def extract(self, htmls):
            assert len(htmls) <= 64
            return super().extract(htmls)

    def make_row(page_id: int | None, seed: int, fetch: int) -> tuple:
        return (
            page_id,
            f"https://example.com/{page_id}",
            make_non_semantic_page(seed, paragraph(seed)),
            fetch,
        )

    cases = [(i, i, 0) for i in range(20)]
    cases += [
        (page_id, seed, fetch)
        for page_id, seed in [(3, 3), (3, 30), (None, 31)]
        for fetch in range(100)
    ]
    pages = create_df(f"{SCHEMA}, fetch int", *(make_row(*case) for case in cases))
    result = extract_main_text(pages, SizeCheckingRule(), shard_pages=64)
    expected = Counter(
        (page_id, paragraph(seed), fetch) for page_id, seed, fetch in cases
    )
    assert row_multiset(result, "page_id", "text", "fetch") == expected


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_preserves_timestamps_and_nested_columns_in_non_utc_session(spark, large_types):
    extra_columns = {
        "fetched_at": "timestamp'2024-11-03 01:30:00-05:00'",
        "visits": "array(named_struct('at', timestamp'2024-01-01 12:00:00Z'))",
        "headers": "map('server', 'any')",
        "meta": "parse_json('[1]')",
        "nothing": "null",
    }
    timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    with session_settings(
        spark,
        timezone_conf | {"spark.sql.execution.arrow.useLargeVarTypes": large_types},
    ):
        pages = create_df(SCHEMA, (1, None, "<p>text</p>")).withColumns(
            {name: F.expr(sql) for name, sql in extra_columns.items()}
        )
        string_columns = [F.col(name).cast("string") for name in extra_columns]
        assert row_multiset(extract_main_text(pages), *string_columns) == row_multiset(
            pages, *string_columns
        )


def test_extract_host_normalises_url_variants():
    urls = [
        "HTTP://WWW.Example.com:80/a?b",
        "https://user@example.com#top",
        "example.com/x@y",
        "//example.com",
    ]
    assert_rows_equal(
        create_df("url string", *zip(urls)).select(extract_host(F.col("url"))),
        *[["example.com"]] * 4,
    )
