"""All pages in these tests are synthetic, and some are intentionally malformed."""

import pytest

from gustline.llm import queries
from gustline.llm.html_outline import Outline
from gustline.llm.site_templates import extract_main_text
from tests.llm.support import create_df_with_conflicting_columns
from tests.support import rows_of, sample_data_path

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain  text", ["plain text"]),
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&amp;lt; &#233;&#xE9; &copy;&nbsp;x &bogus; &#xD800;",
            ["&lt; éé © x &bogus; \ufffd"],
        ),
        (
            '<script>var t="</p>";</script>a<STYLE>p{}</STYLE><!-- <p>b --><title>t</title>',
            ["a"],
        ),
        ("""<p title="a>b" data-x='<p>'>1 < 2 <3</p></div></b>""", ["1 < 2 <3"]),
        ("<svg/>a<svg><text>b</text></svg><ul><li>c<li>d</ul>", ["a", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "<a b='" * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_outline_parses_html_into_text_blocks(markup, blocks):
    assert Outline(markup).blocks == blocks


def extract_page_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    extracted_df = extract_main_text(
        create_df_with_conflicting_columns(
            spark,
            [(page_id, *page) for page_id, page in enumerate(pages)],
            PAGES_SCHEMA,
        )
    )
    return [text for _, text in rows_of(extracted_df.select("page_id", "text"))]


def test_detects_template_per_host_without_semantic_markup(spark, as_if_huge):
    def build_page(page_id: int) -> str:
        quote_html = "<p>A saying that some stories quote.</p>" * (page_id < 3)
        return (
            f"<div class=x{page_id}>Site name</div><div>Offer {page_id % 3}</div>"
            f"<div><p>Story {page_id} is long enough to be most of its page, as stories are.</p>"
            f"{quote_html}<p>Tell a friend</p></div>"
        )

    site_pages = [
        (f"https://Site.example/{page_id}", build_page(page_id))
        for page_id in range(12)
    ]
    *site_texts, other_host_text, null_url_text = extract_page_texts(
        spark,
        [*site_pages, ("https://other.example/", build_page(5)), (None, build_page(5))],
    )
    story = "Story {} is long enough to be most of its page, as stories are."
    assert site_texts == [
        story.format(n) + "\nA saying that some stories quote." * (n < 3)
        for n in range(12)
    ]
    assert (
        other_host_text
        == null_url_text
        == f"Site name\nOffer 2\n{story.format(5)}\nTell a friend"
    )


def test_removes_boilerplate_and_preserves_duplicate_pages(spark):
    semantic_html = """
        <body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav><div id=cookieNotice>Cookies</div>
        <main><article><header><h1>Title</h1></header><p>Body with <a href=x>a link</a>.</p>
        <div class="ad-slot">Buy</div>
        <ul><li>Point</li></ul><form>Sign up</form><footer>Tags</footer></article>
        <section class=comments><article>A very long comment that outweighs the article</article></section></main>
        <aside><article>Teaser</article></aside><footer>Legal</footer>"""
    form_wrapped_html = "<form><div class='page with-sidebar'><h1>Title</h1><p>Body</p><div class=sidebar>More</div></div></form>"
    plain_html = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div><h1>Title</h1><p>The long body</p></div><p>End"
    form_wrapped_html += "<footer>Legal</footer>"
    plain_html += "<div><p>A reply</p><p>Another</p></div>"
    duplicate_pages = [
        ("http://copies.example/", "<article><p>Same</p><p>Same</p></article>")
    ] * 20
    pages = [
        (None, semantic_html),
        ("no scheme", form_wrapped_html),
        (None, plain_html),
        (None, None),
        ("http://a/", ""),
        *duplicate_pages,
    ]
    expected = [
        "Title\nBody with a link.\nPoint",
        "Title\nBody",
        "Title\nThe long body",
        "",
        "",
        *["Same\nSame"] * 20,
    ]
    assert extract_page_texts(spark, pages) == expected


def test_extracts_only_article_text_from_sample_pages(spark):
    data_dir = sample_data_path("sf0.01")
    html_by_page_id = dict(
        queries.read_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    rows = queries.main_texts(spark, data_dir).collect()
    assert len(rows) == len(html_by_page_id)
    for row in rows:
        article_html = (
            html_by_page_id[row.page_id]
            .partition("<article>")[2]
            .partition("</article>")[0]
        )
        assert (row.text, row.n_chars) == (
            "\n".join(Outline(article_html).blocks),
            len(row.text),
        )
