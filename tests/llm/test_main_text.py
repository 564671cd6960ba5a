"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest

from spokeline.llm.main_text import extract_content_blocks, extract_main_text
from tests.llm.support import PAGES_SCHEMA, generate_prose
from tests.support import make_dataframe, collect_sorted_rows

FIRST, SECOND, OTHER = (generate_prose(90, seed) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
KEYWORDS = (
    "bikes docks helmets saddles pedals tyres chains brakes lights locks bells pumps"
)
SENTENCE = "The council said that it will add more of the docks to the east side in the spring."
# Opening tags of an element next to the article, and whether its prose counts as main text.
OPENING_TAG_CASES = [
    ("<div>", True),
    ('<div class="comments">', False),
    ("<div><h2>Comments</h2>", False),
    ("<div><header><h2>9 replies</h2></header>", False),
]


def test_short_blocks_inherit_classification_from_neighbours():
    blocks = [
        LINKS,
        "Sign in",
        KEYWORDS,
        "<h2>Heading</h2>",
        FIRST,
        "Yes.",
        SECOND,
        "Print",
        LINKS,
    ]
    page = "".join(f"<div>{block}</div>" for block in [*blocks, "All rights reserved"])
    assert extract_content_blocks(page) == ["Heading", FIRST, "Yes.", SECOND]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<article>{}</article>",
        "<main><div>{}</div></main>",
        '<div id="postBody">{}</div>',
        "<div>{}</div>",
        '<form><div class="page has-sidebar"><article>{}</article></div></form>',
    ],
)
def test_removes_boilerplate_and_keeps_full_article(wrapper):
    article = f"""
        <h1>Title</h1><p>Lead.<p>{FIRST}</p><div class="ad-slot">Buy it now</div><p>Short.</p>
        <aside>Did you know?</aside><p>{KEYWORDS}</p><p>{SECOND}</p><p>End.</p>
    """
    page = f"""
        <head><title>Tab</title><style>p {{}}</style><script>var t = "</p>{OTHER}"</script>
        <header>The site</header><nav>{LINKS}</nav><div id="cookieNotice">We use them.</div>
        {wrapper.format(article)}
        <section id="comments"><article><p>{OTHER}</p></article></section><footer>&copy; us
    """
    assert extract_content_blocks(page) == [
        "Title",
        "Lead.",
        FIRST,
        "Short.",
        KEYWORDS,
        SECOND,
        "End.",
    ]


@pytest.mark.parametrize(("opening", "is_kept"), [("", True), *OPENING_TAG_CASES])
def test_removes_links_and_teasers_around_article(opening, is_kept):
    page = f"""
        <article><header><h1>Title</h1><p>By a writer</p></header><p>{FIRST}<p>End.
        <h3>More</h3><ul>{LINKS}</ul></article><article>Read this next</article>
        {opening}<p>{OTHER}
    """
    assert extract_content_blocks(page) == ["Title", FIRST, "End.", *[OTHER] * is_kept]


@pytest.mark.parametrize(
    "layout",
    [
        '<main><article>{}</article><div class="article-body">{}</div>{}</main>',
        "<main><article>{}</article>{}</main>{}",
        "<article>{}</article><article>{}</article>{}",
        "<article>{}</article><div>{}</div>{}",
    ],
)
def test_keeps_body_outside_titled_article_element(layout):
    boilerplate = f"<div>{KEYWORDS}</div><ul>{LINKS}</ul><div>All rights reserved</div>"
    page = layout.format(
        f"<h1>Title</h1><p>{FIRST}", f"<p>{SECOND}<p>{OTHER}<p>End.", boilerplate
    )
    assert extract_content_blocks(page) == ["Title", FIRST, SECOND, OTHER, "End."]


def test_keeps_content_split_across_many_article_elements():
    paragraphs = [generate_prose(90, seed) for seed in range(8)]
    page = "<h1>Title</h1>" + "".join(
        f"<article><p>{paragraph}</article>" for paragraph in paragraphs
    )
    assert extract_content_blocks(page) == ["Title", *paragraphs]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_titled_teaser_does_not_replace_main_content(tag):
    main_content = f"<{tag}><h1>Title</h1><p>{FIRST}<p>{KEYWORDS}<p>End.</{tag}>"
    page = f"<article><h1>Teaser</h1></article>{main_content}"
    assert extract_content_blocks(page) == ["Teaser", "Title", FIRST, KEYWORDS, "End."]


@pytest.mark.parametrize(("opening", "is_kept"), OPENING_TAG_CASES)
def test_keeps_prose_after_untagged_article_unless_in_comments(opening, is_kept):
    article = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}<ul><li>One<li>Two</ul>"
    page = f"<div>{LINKS}</div><div>{article}</div>{opening}<div><p>{OTHER}</div></div>"
    assert extract_content_blocks(page) == [
        "Title",
        FIRST,
        SECOND,
        "One",
        "Two",
        *[OTHER] * is_kept,
    ]


@pytest.mark.parametrize(("opening", "is_kept"), OPENING_TAG_CASES)
def test_keeps_prose_longer_than_titled_section_unless_in_comments(opening, is_kept):
    article = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}<p>End."
    trailing_prose = f"<p>{OTHER}" * 9
    page = f"<div>{article}</div>{opening}{trailing_prose}</div>"
    assert extract_content_blocks(page) == [
        "Title",
        FIRST,
        SECOND,
        "End.",
        *[OTHER] * 9 * is_kept,
    ]


@pytest.mark.parametrize("n_lead_words", [40, 130, 200, 2000])
@pytest.mark.parametrize("body", [[SECOND] * 3, [SENTENCE] * 4], ids=["long", "medium"])
def test_keeps_body_after_ad_regardless_of_lead_length(n_lead_words, body):
    lead = generate_prose(n_lead_words, 0)
    paragraphs = ["Later.", *body, "End."]
    page = f"""
        <div><h1>Title</h1><p>{lead}</div><div class="ad">Buy it now</div>
        <div><p>{"<p>".join(paragraphs)}<p>{KEYWORDS}<ul>{LINKS}</ul></div><p>All rights reserved
    """
    assert extract_content_blocks(page) == ["Title", lead, *paragraphs]


def test_keeps_body_in_sibling_of_titled_lead():
    page = f"<div><h1>Title</h1><p>{FIRST}</div><div>{f'<p>{SECOND}' * 5}</div>"
    assert extract_content_blocks(page) == ["Title", FIRST, *[SECOND] * 5]


@pytest.mark.parametrize("heading", ["Comments", "3 Responses", "Kommentare (12)"])
def test_removes_comment_section_inside_article_by_heading(heading):
    page = f"<main><h1>Comments</h1><p>{FIRST}<div><h3>{heading}</h3><p>{OTHER}</div><p>End."
    assert extract_content_blocks(page) == ["Comments", FIRST, "End."]


def test_keeps_all_sections_of_untagged_article():
    sections = f"<section><p>{FIRST}</section><section><h2>Last</h2><p>End.</section>"
    page = f"<div>{LINKS}</div><div><h1>Title</h1>{sections}</div><div>All rights reserved</div>"
    assert extract_content_blocks(page) == ["Title", FIRST, "Last", "End."]


def test_ignores_modifier_classes_and_removes_inline_ads():
    article = f'<p>{FIRST} <span class="ad">Buy it now</span><p>End.'
    page = f'<article class="post tag-social has-comments">{article}</article>'
    assert extract_content_blocks(page) == [FIRST, "End."]


@pytest.mark.parametrize(
    ("inner", "blocks"),
    [
        ("<p> a &amp;lt; b&#33; &eacute;\n\t c&nbsp;d </p>", ["a &lt; b! é c d"]),
        (
            "<p><b>un<i>closed<br><p>next<br>line<br> <br>block",
            ["unclosed", "next line", "block"],
        ),
        ("<p>a <!-- <p>b --> c<![odd[ d ]]> 1 < 2</span>", ["a c 1 < 2"]),
        (
            '<p>seen<span hidden>no</span><button>no</button><p style="display: none">no',
            ["seen"],
        ),
        (
            '<p>See <a href="/x">this page</a> too.<p>cut <a href="/y',
            ["See this page too.", "cut"],
        ),
        ("<div><b>" * 20_000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=[
        "references",
        "breaks",
        "comments",
        "hidden",
        "links",
        "nesting",
        "long numbers",
    ],
)
def test_handles_markup_edge_cases(inner, blocks):
    assert extract_content_blocks(f"<article>{inner}") == blocks


def test_extracts_main_text_for_every_row(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 3000
    pages = [None, "", f"<nav>{LINKS}</nav>", "<main>a<p>b</main>", long_page]
    df = make_dataframe(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(pages)],
        PAGES_SCHEMA,
    ).coalesce(1)
    texts = [
        text
        for _, text in collect_sorted_rows(
            df.select("page_id", extract_main_text("html"))
        )
    ]
    assert texts == ["", "", "", "a\n\nb", "\n\n".join([FIRST] * 3000)]
