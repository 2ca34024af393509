import pytest

from tallywatch.llm.html_text import extract_main_text, extract_article_text
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import with_clashing_columns

# Synthetic paragraphs, each long enough to be classified as content in the first pass.
FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night and the mill was cut off from the town."] * 3
)
SECOND_PARAGRAPH = " ".join(
    ["By the morning it had fallen, and all of the roads were open again."] * 3
)
COMMENT_TEXT = " ".join(
    ["I was there and it is not true that the roads were open to all."] * 3
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"


def test_removes_boilerplate_elements_containing_prose():
    page = f"""<html><head><title>Flood</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header><p>{COMMENT_TEXT}</header><nav>{NAV_LINKS_HTML}</nav>
        <div id="cookie-notice"><p>{COMMENT_TEXT}</p></div><script>var p = "</p><p>x";</script>
        <main><article class="tag-social"><header><h1>Flood</h1><p>By staff</p></header>
          <p>{FIRST_PARAGRAPH}<div class="ad">Buy now</div><!-- <p>old</p> --><p>{SECOND_PARAGRAPH}</p>
          <form><label>Mail</label><p>{COMMENT_TEXT}</p></form><p hidden>{COMMENT_TEXT}</p>
          <section class="comments"><article><p>{COMMENT_TEXT}</p></article></section>
        </article><aside><p>{COMMENT_TEXT}</p></aside></main>
        <div><p>{COMMENT_TEXT}</p></div><footer>&copy; Mill News</footer>"""
    assert extract_article_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_short_blocks_inherit_nearest_classified_block_label_without_landmarks():
    page = f"""<div>{NAV_LINKS_HTML}<div>Sign in</div></div>
        <div><h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>It rained.</div><div>{SECOND_PARAGRAPH}</div>
          <div>The end.</div></div>
        <div><div>More</div>{NAV_LINKS_HTML}<p>Between menus</p>{NAV_LINKS_HTML}</div>"""
    assert (
        extract_article_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\nIt rained.\n{SECOND_PARAGRAPH}\nThe end."
    )


@pytest.mark.parametrize("tag", ["div", "article"])
def test_removes_prose_in_containers_structured_differently_from_article(tag):
    comments_html = f"<{tag} class=k9><p>Ann</p><p>{COMMENT_TEXT}</p></{tag}>" * 5
    page = f"""<div class=z1><p>{COMMENT_TEXT}</p></div>
        <{tag} class=x7><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><blockquote><p>{FIRST_PARAGRAPH}</p></blockquote></{tag}>
        <{tag} class=x7><p>{SECOND_PARAGRAPH}</p></{tag}><div class=q2><h3>Views</h3>{comments_html}</div>"""
    assert (
        extract_article_text(page)
        == f"Flood\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_extracts_article_from_page_wrapped_in_form():
    assert (
        extract_article_text(
            f"<form>{NAV_LINKS_HTML}<article><p>{FIRST_PARAGRAPH}</article><p>{COMMENT_TEXT}</form>"
        )
        == FIRST_PARAGRAPH
    )


def test_removes_long_blocks_with_high_link_or_low_stop_word_density():
    keywords = "flood river mill town rain roads weather " * 6
    page = f"<div>{keywords}</div><div>{FIRST_PARAGRAPH}</div><div><a href=/x>{COMMENT_TEXT}</a> more</div>"
    assert extract_article_text(page) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p>A.</p>", "A."),
        ("<p> a \n\t b&nbsp;c </p><p> </p><p>d</p>", "a b c\nd"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &nosuch;</p>",
            "<b> &amp; é😀 &nosuch;",
        ),
        ("<p>un<b>broken</b> <a href=x>link</a> in a line", "unbroken link in a line"),
        ("<p><b>open<br><p>next</p></i></div>", "open\nnext"),
        ("<p>one<br>line<br> <br/>two", "one line\ntwo"),
        ('<P TITLE="a > b">1 < 2 > 0</P>', "1 < 2 > 0"),
        ("<table><tr><td>a<td>b</table><ul><li>c<li>d</ul>", "a\nb\nc\nd"),
        (
            "<p>川の水位が上がった。</p><svg><text>x</text></svg><svg/><p>朝</p>",
            "川の水位が上がった。\n朝",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_and_normalizes_article_text(inner, expected):
    assert (
        extract_article_text(
            f"<nav>{NAV_LINKS_HTML}</nav><article>{inner}</article><footer>x</footer>"
        )
        == expected
    )


@pytest.mark.parametrize(
    "filler",
    ["<div>", "<", "<a b='", "<!--", "<script ", "</p>", "<b>", '<i x="', "<!"],
)
def test_parses_long_malformed_html_in_linear_time(filler):
    assert extract_article_text(
        f"<p>{FIRST_PARAGRAPH}</p>" + filler * 30_000
    ).startswith(FIRST_PARAGRAPH)


def test_handles_edge_case_duplicate_and_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 10_000
    rows = [
        (None, None),
        (1, ""),
        (2, NAV_LINKS_HTML),
        (3, "plain"),
        (3, "plain"),
        (4, long_page),
    ]
    pages = with_clashing_columns(make_df(spark, rows, "page_id long, html string"))
    extracted = extract_main_text(pages.withColumn("text", pages.page_id))
    assert extracted.columns == [*pages.columns, "text"]
    expected = ["", "", "", "plain", "plain", "\n".join([FIRST_PARAGRAPH] * 10_000)]
    assert_rows(
        extracted.select("page_id", "text"), zip([row[0] for row in rows], expected)
    )
    assert extract_main_text(pages.limit(0)).collect() == []
