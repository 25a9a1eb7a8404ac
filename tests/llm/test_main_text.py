"""Test article extraction and boilerplate removal on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridwear.llm.main_text import extract_main_text, extract_article

FIRST_PARAGRAPH = "The first paragraph, long enough to count, tells how the story begins, and with whom."
SECOND_PARAGRAPH = (
    "The second one, of similar length, carries it on, slowly, towards its end."
)
BOILERPLATE = (
    "Something else entirely, with many commas, many words, and no place in the article. "
    * 4
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long link, with commas, number {n}</a>' for n in range(30)
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{BOILERPLATE}</nav><article>{ARTICLE_HTML}</article><footer>x",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=comments>"
        + f"<article><p>{BOILERPLATE}</article>" * 9,
        f'<div class="cookieNotice"><p>{BOILERPLATE}</div><main>{ARTICLE_HTML}<aside>{BOILERPLATE}</aside></main>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE}</div><p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}</ul></article>',
        f"<article>{ARTICLE_HTML}<form><p>{BOILERPLATE}</p><label>Name</label><button>Send</button></form>",
        f'<title>T</title><script>a="</p>"</script><style>p{{}}</style><!-- {BOILERPLATE} -->{ARTICLE_HTML}',
        f'<article>{ARTICLE_HTML}<p hidden>{BOILERPLATE}</p><p style="display: none">{BOILERPLATE}</p></article>',
        f'<div class="page has-sidebar"><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE}</div></div>',
        f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div>',
        f"<div class=part><p>{FIRST_PARAGRAPH}</div><div class=part><p>{SECOND_PARAGRAPH}</div><div><ul>{LINKS_HTML}</ul></div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><div><div><p>{SECOND_PARAGRAPH}</div></div></article><p>{SECOND_PARAGRAPH}",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH[:9]}</b>{SECOND_PARAGRAPH[9:]}</span></div>",
        f"<![if !IE]><![unknown[ x ]]>{ARTICLE_HTML}",
        "<div>" * 5000 + ARTICLE_HTML,
        ARTICLE_HTML + "<a " * 50_000,
        ARTICLE_HTML + "<!-- never closed > " * 50_000,
    ],
    ids=range(18),
)
def test_extracts_only_article_text(html):
    assert extract_article(html) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_decodes_entities_normalises_whitespace_and_preserves_block_order():
    html = """<article><header><h1> Fish &amp; chips </h1></header><p>Caf&eacute;&#33;
        A <a href=x>li</a><i>nk</i>,<br>&lt;b&gt;</p><ul><li>One<li>Two</ul>
        <p>Ok.<p>Ok.</article>"""
    expected_blocks = ["Fish & chips", "Café! A link, <b>", "One", "Two", "Ok.", "Ok."]
    assert extract_article(html).split("\n\n") == expected_blocks


@pytest.mark.parametrize("stories", [1, 10])
def test_form_wrapping_whole_page_is_not_boilerplate(stories):
    assert (
        extract_article(f"<form><div>{ARTICLE_HTML * stories}</div></form>").count(
            FIRST_PARAGRAPH
        )
        == stories
    )


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="widget Blog"><div class="entry-content"><h2>T</h2>{ARTICLE_HTML}</div></div>',
        f'<div class="content-sidebar-wrap"><article><h2>T</h2>{ARTICLE_HTML}</article></div>',
        f'<article class="post comments-open"><h2>T</h2>{ARTICLE_HTML}</article>',
        f'<main><article><h1>T</h1><div class="builder-widget-container">{ARTICLE_HTML}</div></main>',
        f'<article><h1>T</h1><p>{FIRST_PARAGRAPH}<section id="related-work"><p>{SECOND_PARAGRAPH}</section></article>',
        f'<article><h1>T</h1><p>{FIRST_PARAGRAPH}<div id="online-advertising"><p>{SECOND_PARAGRAPH}</div></article>',
        f"<main><header><h1>T</h1></header>{ARTICLE_HTML}</main>",
        f"<main><header><h1>T</h1></header><article>{ARTICLE_HTML}</article></main>",
        f'<div class="post-header"><h1>T</h1></div><div class="post-body">{ARTICLE_HTML}</div>',
        f'<article><header><h1><a href="/t">T</a></h1></header>{ARTICLE_HTML}</article>',
        f'<div class="right-sidebar"><div class="story"><h1>T</h1>{ARTICLE_HTML}</div></div>',
        f'<article><h1>T</h1>{ARTICLE_HTML}<div class="share-this"><a href=x>Share</a> it</div></article>',
        f'<article><h1>T</h1>{ARTICLE_HTML}<div id="comments"><p>{BOILERPLATE}<p>{BOILERPLATE}</div></article>',
    ],
    ids=range(13),
)
@pytest.mark.parametrize("surrounded", [False, True])
def test_keeps_article_text_despite_boilerplate_like_names(html, surrounded):
    prefix = (
        f'<div class="site-header"><h1>Site</h1></div><div><ul>{LINKS_HTML}</ul></div>'
    )
    suffix = (
        f'<div class="sidebar">{BOILERPLATE}</div><div id="comments">'
        + f"<div><p>{BOILERPLATE}</div>" * 99
    )
    assert (
        extract_article(prefix + html + suffix if surrounded else html)
        == f"T\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_keeps_span_with_boilerplate_class_only_within_other_text():
    html = """<article><p>Press the <span class="menu">File</span> entry<b class="ad">Buy</b></p>
        <p><span class="share">Share</span></p><pre>x <i class="comment"># why</i></pre>"""
    assert extract_article(html) == "Press the File entry\n\nx # why"


@pytest.mark.parametrize("rest", ["", f"<p>{BOILERPLATE}</div><article></article>"])
def test_ignores_cookie_banner_when_article_is_missing(rest):
    assert extract_article(f'<div class="cookie-banner"><p>{BOILERPLATE}{rest}') == ""


def test_selects_first_container_on_tie():
    separator = (
        f"</article><ul>{LINKS_HTML}</ul></div><div><ul>{LINKS_HTML}</ul><article>"
    )
    assert (
        extract_article(
            f"<div><article><p>{FIRST_PARAGRAPH}{separator}<p>{FIRST_PARAGRAPH.upper()}"
        )
        == FIRST_PARAGRAPH
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p> </p> <div> </div> <li> <td> <tr> <b> </b> <a\thref=x> </a> <br/> "
            "<nav> <svg> </svg> <h1> <article> </article> <form> </body> <p/> "
            "&# &amp; x , \0".split(" ") + ["&#" + "9" * 5000]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    text = extract_article("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(frame):
    pages = [
        None,
        "",
        f"<nav>{BOILERPLATE}</nav>",
        "plain text",
        "plain text",
        ARTICLE_HTML * 20_000,
    ]
    rows = [(page_id, None, html, 0) for page_id, html in enumerate(pages)]
    pages_df = frame("page_id long, url string, html string, text int", rows)
    texts = [row.text for row in extract_main_text(pages_df).sort("page_id").collect()]
    assert texts == [
        "",
        "",
        "",
        "plain text",
        "plain text",
        "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 20_000),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
