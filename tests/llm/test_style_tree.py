"""Test main text extraction with site style trees. All sites, pages and user comments are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cratewise.llm.outline import PageOutline
from cratewise.llm.pruning import ExtractionSettings
from cratewise.llm.style_tree import (
    extract_main_text,
    extract_page_styles,
    build_site_style_tree,
)
from cratewise.runtime import create_literal_df
from tests.llm.corpus import (
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News {n}</a></ul>'
TEMPLATES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{{{}}}}</style></head><body>
        <header><h1>The Daily Site</h1></header><nav>{MENU}</nav><script>var end = "</p>";</script>
        <main><article><header>{{title}}</header>{{body}}<div class="ad-slot">{{advert}}</div>
        <footer>Filed under news</footer></article>
        <section id="comments"><article><p>{{comment}}</p></article></section></main>
        <aside>{{advert}}</aside><form>Your address <input name="a"><button>Send</button></form>""",
    "named": f"""<form><div class="page has-sidebar"><div class="cookieNotice">We use cookies.</div>
        <div id="nav">{MENU}</div><div class="post post-{{n}} tag-social"><header>{{title}}</header>
        <div class="entry">{{body}}</div></div>
        <div class="comment-list"><p>{{comment}}</p></div><div class="sidebar">{{advert}}</div></div></form>""",
    "opaque": f"""<div class="k1">{MENU}</div><div class="xq">{{advert}}</div>
        <div class="zt">{{title}}<div class="b">{{body}}</div></div><div class="uv"><p>{{comment}}</p></div>""",
    "bare": f"""<div>Welcome to our site, which has brought you the news for many years.</div><div>{MENU}</div>
        <div>{{title}}{{body}}</div><div><p>Page {{n}} is protected by law.<p>Write to us at any time.</div>""",
    "slots": f"""<div>{MENU}</div><div>{{advert}}</div><div>{{title}}{{body}}</div><div><p>{{comment}}</div>""",
    "table": f"""<table><tr><td colspan=2>A site that is laid out as in the old days<tr><td>{MENU}
        <td>{{title}}{{body}}<tr><td>You are visitor number {{n}}</table>""",
}


def make_article(page_id: int) -> list[str]:
    paragraphs = [
        " ".join(prose(10 * page_id + n, 30).split()) for n in range(2 + page_id % 3)
    ]
    return [prose(page_id, 4), *paragraphs, "Every article ends with this line."]


def render_page(template: str, page_id: int) -> str:
    title, *paragraphs = make_article(page_id)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    boilerplate = {
        "advert": prose(7_000 + page_id, 8),
        "comment": prose(8_000 + page_id, 20),
    }
    return TEMPLATES[template].format(
        n=page_id, title=f"<h1>{title}</h1>", body=body, **boilerplate
    )


def pages(spark, rows):
    return create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def make_site_rows(template: str, page_ids) -> list[tuple]:
    return [
        (n, f"https://{template}.example.com/{n}", render_page(template, n))
        for n in page_ids
    ]


def expected_articles(rows) -> list[tuple]:
    return sort_rows(
        (page_id, url, "\n".join(make_article(page_id))) for page_id, url, _ in rows
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; b&#233;&nbsp; c\n\t<i>d</i>e</p>", ["a &lt; bé c de"]),
        ("<p><b>open<br><p>next</div></b>", ["open", "next"]),
        ("<div>before<p>in</p>after</div>", ["before", "in", "after"]),
        (
            "a<!-- no --><script>'</p>'</script><span hidden>no</span><p style='display: none'>no<p>b",
            ["a", "b"],
        ),
        ("1 < 2 <![odd]> &#" + "9" * 5_000 + ";", ["1 < 2 \ufffd"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["references", "unclosed", "mixed", "unread", "broken", "deep"],
)
def test_parsed_blocks_match_browser_rendering(html, blocks):
    assert [text for _, text in PageOutline(html).blocks] == blocks


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![&#;= x'",
                "<p>",
                "</p>",
                "<td>",
                "<li>",
                "<a>",
                "<div ",
                "</div>",
                "<!--",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    assert all(
        node.parent < index
        for index, node in enumerate(PageOutline("".join(fragments)).branches)
    )


def test_importance_is_entropy_across_pages_of_same_host(spark):
    bodies = [
        "<div>same</div>",
        "<div>same</div><div>x</div>",
        "<div>same</div><div>y</div>",
        "<div>else</div>",
    ]
    rows = [
        (n, f"http://Example.com/{n}", f"<main>{body}</main>")
        for n, body in enumerate(bodies + bodies)
    ]
    tree_rows = collect_sorted_rows(
        build_site_style_tree(extract_page_styles(pages(spark, rows))),
        "pages",
        "styles",
        "presentation",
        "content",
    )
    repeated_text_importance = pytest.approx(1 - 0.75 * math.log(3, 4))
    assert tree_rows == [
        (2, 1, 0.0, 1.0),
        (4, 1, 0.0, repeated_text_importance),
        (4, 1, 0.0, 1.0),
        (4, 2, 0.5, 1.0),
    ]


def test_extracts_only_article_text_for_every_template(spark, either_join):
    rows = [
        row
        for n, template in enumerate(TEMPLATES)
        for row in make_site_rows(template, range(20 * n, 20 * n + 12))
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows))
    ) == expected_articles(rows)


def test_entropy_removes_boilerplate_without_semantic_markup(spark):
    rows = [
        (n, url, html.replace("h1>", "p>"))
        for n, url, html in make_site_rows("bare", range(5))
        + make_site_rows("table", range(5, 9))
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows), ExtractionSettings(frame_weight=1))
    ) == expected_articles(rows)
    (single_page,) = extract_main_text(pages(spark, rows[:1])).collect()
    assert single_page.text.startswith("Welcome to our site")


def test_presentation_entropy_distinguishes_article_sections_from_ad_slots(spark):
    def render_sectioned_page(page_id: int) -> tuple[str, list[str]]:
        title, *first_section = make_article(page_id)
        second_section = [
            prose(9_000 + 10 * page_id + n, 4) for n in range(1 + page_id % 2)
        ]
        first_html, second_html = (
            "".join(f"<p>{text}</p>" for text in section)
            for section in (first_section, second_section)
        )
        ad_html = f"<div><p>{prose(7_000 + page_id, 8)}</p></div>"
        return (
            f"<main><div><h1>{title}</h1>{first_html}</div>{ad_html}<div>{second_html}</div></main>",
            [title, *first_section, *second_section],
        )

    rows = [
        (n, f"https://sections.example.com/{n}", *render_sectioned_page(n))
        for n in range(12)
    ]
    result_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]), ExtractionSettings(frame_weight=1)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, url, "\n".join(blocks)) for n, url, _, blocks in rows
    )


def test_preserves_articles_for_single_page_sites_and_duplicate_pages(spark):
    rows = [
        *make_site_rows("named", [1]),
        *make_site_rows("opaque", [2]),
        (3, None, render_page("semantic", 3)),
        (4, "junk", render_page("named", 4)),
    ]
    rows += make_site_rows("semantic", [5, 5]) + [
        (
            5,
            "https://semantic.example.com/b",
            render_page("semantic", 5) + "<nav>new</nav>",
        )
    ]
    rows += make_site_rows("bare", [6] * 30 + [7, 8])
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows))
    ) == expected_articles(rows)


def test_preserves_paragraphs_with_custom_markup_in_near_duplicates(spark):
    def render_article(
        page_id: int, container_tag: str, opening_tag: str, closing_tag: str
    ) -> str:
        title, *paragraphs = make_article(page_id)
        return f"<{container_tag}><h1>{title}</h1>" + "".join(
            opening_tag + text + closing_tag for text in paragraphs
        )

    css_class_rows = [
        (
            2,
            f"http://a.example/{n}",
            f"<nav>{n}</nav>" + render_article(2, "article", "<p class=x>", ""),
        )
        for n in "ab"
    ]
    # The last paragraph positions occur only in the two duplicates of the longest article.
    div_wrapped_rows = [
        (
            page_id,
            f"http://b.example/{n}",
            f"<nav>{n}</nav>" + render_article(page_id, "div", "<div>", "</div>"),
        )
        for n, page_id in zip("abcdefg", (5, 5, 0, 1, 3, 4, 6))
    ]
    result_df = extract_main_text(
        pages(spark, css_class_rows + div_wrapped_rows)
    ).filter("page_id IN (2, 5)")
    assert collect_sorted_rows(result_df) == expected_articles(
        css_class_rows + div_wrapped_rows[:2]
    )


def test_sample_page_extraction_does_not_require_semantic_markup(spark, data_dir):
    pages_df = spark.read.parquet(str(data_dir / "sf0.1" / "pages.parquet"))
    generic_html = F.regexp_replace(
        "html", r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>", "<$1div>"
    )
    semantic_rows, generic_rows = (
        collect_sorted_rows(extract_main_text(df))
        for df in (pages_df, pages_df.withColumn("html", generic_html))
    )
    assert len(set(semantic_rows) & set(generic_rows)) >= 0.95 * len(semantic_rows)


def test_returns_one_text_per_edge_case_page(spark):
    boilerplate_only_page = TEMPLATES["bare"].format(n=9, title="", body="")
    long_text = "\n".join(f"Paragraph {n} of very many." for n in range(20_000))
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    edge_case_rows = [
        (None, None, None),
        (11, "", ""),
        (12, "https://bare.example.com/", boilerplate_only_page),
        (13, None, long_page),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            pages(spark, make_site_rows("bare", range(3)) + edge_case_rows)
        )
    )
    expected = (
        [(*row[:2], "") for row in edge_case_rows[:3]]
        + [(13, None, long_text)]
        + expected_articles(make_site_rows("bare", range(3)))
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert extract_main_text(pages(spark, [])).collect() == []
