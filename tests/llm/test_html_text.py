"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import collect_by_id
from tideweir.llm.html_text import extract_main_text, main_text, path_scores
from tideweir.llm.tag_paths import parse_page

FIRST_PARAGRAPH = "The weir was rebuilt in spring, after the floods had carried off its gates, its ladder and half of its crest."
SECOND_PARAGRAPH = "Anglers welcomed the work; millers, who had paid for it, said less. Both expect the eels back by autumn."
BODY = f"<h1>A new weir</h1><p>{FIRST_PARAGRAPH}</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Gates<li>Ladder</ul>"
ARTICLE = f"A new weir\n{FIRST_PARAGRAPH}\nReactions\n{SECOND_PARAGRAPH}\nGates\nLadder"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All the news, every day</a></li></ul>"
COMMENTS_HTML = "<div><p>I remember the old one, and it was better.</p></div>" * 4
HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <li> <td> <b> </b> <![ <!-- &# x; <svg> </svg> <h1 <i hidden> a".split() + [
    " "
]

PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head>
        <body><header><h1>Site</h1>{MENU}</header>
        <main><article>{BODY}<footer>Filed under rivers.</footer></article>
        <section id="comments"><p>{FIRST_PARAGRAPH * 5}</p></section></main><aside><p>{SECOND_PARAGRAPH}</p></aside>
        <form><p>Sign up, today.</p><button>Go</button></form><footer>Copyright, all rights.</footer>""",
    "named divs": f"""<div id="header">Site, since 1900.</div><div class="cookieNotice"><p>{SECOND_PARAGRAPH}</p></div>
        <div class="post">{BODY}<div class="ad-slot">Buy nets, rods, boots.</div></div>
        <div class="comment-list">{COMMENTS_HTML}</div><div class="site-footer">Imprint.</div>""",
    "meaningless names": f"""<div class="x1">{MENU}</div><div class="x2">Buy nets, rods, boots.</div>
        <div class="x3">{BODY}</div><div class="x4">{COMMENTS_HTML}</div><div class="x5"><p>Copyright, 2020.</p></div>""",
    "table layout": f"""<table><tr><td class="l">{MENU}<p>Weather: mild.<td class="m">{BODY}<tr><td>Imprint.</table>""",
    "wrapped in a form": f"""<form><div class="has-sidebar"><div>{BODY}</div>
        <div class="sidebar">Hi, there.</div></div>""",
    "header in the article": f"""<article><header><h1>A new weir</h1><p class="byline">By A. Writer</p></header>
        <div><div>{BODY.partition("</h1>")[2]}</div></div></article><div><p>Elsewhere, a fair.</p></div>""",
    "no names, long comments": f"""<div><a href="/">Home</a> | <a href="/a">Archive</a></div><div><div>{BODY}</div>
        <div><p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><p>Copyright, 2020.</p></div>""",
    "title set apart": f"""<div class="a">{MENU}</div><div class="b"><div class="c"><h1>A new weir</h1></div>
        <div class="d">{BODY.partition("</h1>")[2]}{MENU}</div></div><div class="e">Imprint.</div>""",
    "lines in a div": f"""<div class="a">Hello.</div><div class="b">{"<br><br>".join(ARTICLE.splitlines())}</div>""",
    "bare": BODY,
    "ids that only sound like furniture": f"""<article><h1>A new weir</h1><p>{FIRST_PARAGRAPH}</p>
        <section id="related-work"><h2 id="social-impact">Reactions</h2><p>{SECOND_PARAGRAPH}</p></section>
        <section id="market-share"><ul><li>Gates<li>Ladder</ul></section></article><aside>{SECOND_PARAGRAPH}</aside>""",
    "a doubtful class and longer comments": f"""<article class="post tag-cookies">{BODY}</article>
        <div id="comments">{COMMENTS_HTML * 20}</div>""",
    "a lesser title in a doubtful wrapper": f"""<header><h1>The River Post</h1></header>
        <div class="has-sidebar">{BODY.replace("h1", "h2")}</div><div class="sidebar">Hi, there.</div>""",
    "comments as articles": f"""<div>{BODY}</div>{f"<article><p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></article>" * 6}""",
    "unnamed comments and adverts in the article": f"""<article>{BODY}<div>Buy nets, rods, boots.</div>
        <div>{COMMENTS_HTML * 5}</div></article>""",
    "only the site has a title": f"""<header><h1>The River Post</h1></header>
        <div>{"".join(f"<p>{line}" for line in ARTICLE.splitlines())}</div><div class="b">Imprint.</div>""",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_text(style):
    assert main_text(PAGES[style]) == ARTICLE


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_linked_content_and_drops_navigation_links(wrapper):
    linked_content = """<p><a href='/r'>The council's full report</a>.</p>
        <ul><li>Sluice<li><a href='/p'>Plans</a></ul>
        <table><tr><td class='who'><a href='/m'>Millers</a><td>paid for it</table>"""
    nav_links = "<div><a href='/1'>Older</a> | <a href='/3'>Newer</a></div>"
    html = f"{MENU}<{wrapper}>{BODY}{linked_content}{nav_links}</{wrapper}>"
    assert (
        main_text(html)
        == f"{ARTICLE}\nThe council's full report.\nSluice\nPlans\nMillers\npaid for it"
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_source_links_and_wrapped_tables_and_code(wrapper):
    extra_content = """<div class="scroll"><table><tr><td>Eels<td>40</table></div><div><div><pre>make weir</pre></div></div>
        <h2>Sources</h2><ul><li><a href='/1'>The minutes</a><li><a href='/2'>The survey</a></ul>"""
    html = f"{MENU}<{wrapper}>{BODY}{extra_content}</{wrapper}>"
    assert (
        main_text(html)
        == f"{ARTICLE}\nEels\n40\nmake weir\nSources\nThe minutes\nThe survey"
    )


def test_zero_threshold_keeps_all_text_and_ratios_override_class_name():
    unfiltered_text = main_text(PAGES["semantic"], threshold=0)
    assert all(
        text in unfiltered_text
        for text in (
            "Site",
            "Home",
            "Filed under rivers.",
            FIRST_PARAGRAPH * 5,
            "Sign up, today.",
        )
    )
    assert main_text(
        f"<div class='widget'>{f'<p>{FIRST_PARAGRAPH}' * 60}</div><div>Imprint</div>"
    ) == "\n".join([FIRST_PARAGRAPH] * 60)


def test_path_scores_match_expected_ratios():
    paths, blocks = parse_page(
        f"<div class='a'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>{COMMENTS_HTML}<div class='b'>Hi</div>"
    )
    scores = [path_scores(paths)[path_id] for path_id, _ in blocks]
    article_score = math.sqrt(
        len(FIRST_PARAGRAPH + SECOND_PARAGRAPH)
        * (len(re.findall("[.,;]", FIRST_PARAGRAPH + SECOND_PARAGRAPH)) + 1)
    )
    comment_score = math.sqrt(4 * len(blocks[2][1]) * (4 * 2 + 1) / 4)
    assert scores == pytest.approx(
        [article_score] * 2 + [comment_score] * 4 + [article_score * 0.3 * 0.4]
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p>  Fish &amp;\n chips&nbsp;&#8364;3, <b>un<i>be</b>liev</i>able &lt;b&gt; <a href='/'>here</a>.<br>Next"
    assert main_text(html) == "Fish & chips €3, unbelievable <b> here.\nNext"


def test_ignores_scripts_comments_and_hidden_elements():
    html = """<script>var t = "</p><p>no";</script><p>One, <!-- no --><span hidden>no</span>two.</p>
        <p style="display: none">No, never.</p><noscript><p>No.</p></noscript><p>Three.<svg><text>no</text></svg>"""
    assert main_text(html) == "One, two.\nThree."


def test_drops_boilerplate_when_article_is_short_or_empty():
    template = "<nav>{menu}</nav><div class='ad'>{advert}</div><article>{article}</article><footer>{advert}</footer>"
    assert (
        main_text(
            template.format(
                menu=MENU, advert=FIRST_PARAGRAPH, article="<h1>Oh</h1><p><b>Oh<br>"
            )
        )
        == "Oh\nOh"
    )
    assert (
        main_text(template.format(menu=MENU, advert=FIRST_PARAGRAPH, article="")) == ""
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == block.strip() != ""
        for block in main_text("".join(fragments)).splitlines()
    )


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark):
    html_inputs = [
        None,
        "",
        BODY,
        BODY,
        f"<p>{FIRST_PARAGRAPH}" * 30_000,
        "<div>" * 5_000 + FIRST_PARAGRAPH,
    ]
    pages = spark.createDataFrame(
        list(enumerate(html_inputs)), "doc_id long, html string"
    ).withColumn("text", lit(0))
    result = extract_main_text(pages).drop("html")
    expected = [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "\n".join([FIRST_PARAGRAPH] * 30_000),
        FIRST_PARAGRAPH,
    ]
    assert collect_by_id(result, "text") == expected
    assert collect_by_id(result, "n_chars") == [len(text) for text in expected]
    assert extract_main_text(pages.limit(0)).collect() == []
