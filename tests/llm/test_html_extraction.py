import random
import time
from collections import Counter
from itertools import combinations, product

import pytest

from mergewright.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from mergewright.llm.html_layout import LayoutFeatures
from mergewright.llm.min_cut import solve_min_cut
from mergewright.sources.literals import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)

# All pages in this module, including their notices and reader comments, are synthetic.
FIRST, SECOND, THIRD, CHATTER = (
    generate_text(random.Random(seed), 60) + "." for seed in range(4)
)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p>"
BODY += f"<ul><li>one<li>two</ul><p>{THIRD}</p>"
EXPECTED_TEXT = f"The title {FIRST} Yes. More {SECOND} one two {THIRD}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(6))
    + "</ul>"
)
COOKIE_NOTICE = (
    "We use cookies to make this site work, and by staying you agree to that."
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article>
        <section id="comments"><article><p>{CHATTER * 9}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><div><p>{COOKIE_NOTICE}</p></div><footer>© Site</footer>""",
    "named divs": f"""<div id="topNav">{LINKS}</div><div class="cookie-bar">{COOKIE_NOTICE}</div>
        <div class="post-body">{BODY}<div class="share">Share this</div></div>
        <div class="comment"><div class="content">{CHATTER}</div></div>
        <div class="footer">Contact us.</div>""",
    "unnamed divs": f"""<div>{LINKS}Welcome back{LINKS}</div>
        <div><div>{BODY}</div><div>{LINKS}</div></div><div>© Site</div>""",
    "unnamed comments": f"""<div>{COOKIE_NOTICE}</div><div>{BODY}</div>
        <div>{f'<div><a href="/u">someone</a> wrote<p>{CHATTER}</p></div>' * 30}</div>""",
    "teasers": f"<article>{BODY}</article><div>{f'<article><p>{COOKIE_NOTICE}</p></article>' * 3}</div>",
    "title apart": f"""<div><h1><a href=/>Site</a></h1></div>
        <div><div>{BODY.replace("</h1>", "</h1></div><div>")}""",
    "broad main": f"""<div id="main"><div class="header"><p>{COOKIE_NOTICE}</p></div><div>{BODY}</div>
        <div>{LINKS}{COOKIE_NOTICE}</div></div>""",
    "named title": f"<div>{LINKS}</div><div>{BODY.replace('<h1>', '<h1 class=post-title>')}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>© Site, all rights reserved</table>",
    "wrapped": f"""<body class="sidebar-left"><form><div class="content-sidebar-wrap">
        <article class="tag-social">{BODY}
        <form><label>Your name</label><textarea>Write here</textarea></form></article>
        <div class="sidebar">{COOKIE_NOTICE}</div></div></form>""",
    "interrupted": f"""<article><header>{BODY.replace("</h1>", f"</h1></header><p class=ad>{COOKIE_NOTICE}</p>")}
        <p hidden>{COOKIE_NOTICE}</p><span class="sponsored">Buy</span><nav>{LINKS}</nav>""",
}
TITLE, _, PARAGRAPHS = BODY.partition("</h1>")
TITLE, LESSER_BODY = f"{TITLE}</h1>", BODY.replace("h1>", "h2>")
MENU = f"<nav>{LINKS}</nav>"
FOOT = f"<footer><p>{COOKIE_NOTICE}</p></footer>"
COMMENT_WITH_AUTHOR = f'<div><a href="/u">someone</a> wrote<p>{CHATTER}</p></div>'
# Layouts where relying on tag, class or id names alone would drop the article or keep boilerplate.
LAYOUTS |= {
    "page builder": f'<article>{TITLE}<div class="builder-widget-container">{PARAGRAPHS}</div></article>',
    "a frame for each paragraph": "<main><div class='widget text-widget'>"
    + BODY.replace("<p>", "</div><div class='widget text-widget'><p>")
    + f"</div></main>{FOOT}",
    "script hook": f'<article>{TITLE}<div class="article-body js-share-selection">{PARAGRAPHS}</article>',
    "blog widget": f"""{MENU}<div class="widget Blog"><h3 class="post-title">The title</h3>
        <div class="post-body entry-content">{PARAGRAPHS.replace("h2>", "h4>")}</div></div>
        <div class="widget Archive"><h3>Archive</h3>{LINKS}</div>{FOOT}""",
    "layout class": f"""{MENU}<div class="content sidebar-right">{LESSER_BODY}</div>
        <div class="sidebar"><p>{CHATTER}</p></div>""",
    "layout class alone": f"""<header><h1>Site</h1></header>
        <div class="right-sidebar">{LESSER_BODY}</div>{FOOT}""",
    "page-wide form": f"""<form><div class="cookie-bar">{COOKIE_NOTICE}</div>{MENU}
        <div>{LESSER_BODY}</div>{FOOT}</form>""",
    "body after a byline": f"""<article>{TITLE}<div class="ad-supported">{PARAGRAPHS}</div>
        <div id="comments"><p>{CHATTER * 9}</p></div></article>""",
    "topics as ids": f"""<article>{TITLE}<section id="related-work"><p>{FIRST}</p><p>Yes.</p></section>
        <section id="binary-search"><h2>More</h2><p>{SECOND}</p></section>
        <section id="social-policy"><ul><li>one<li>two</ul></section>
        <section id="how-cookies-work"><p>{THIRD}</p></section>
        <section id="related-posts"><h2>Related posts</h2>{LINKS}</section>
        <section id="reader-comments"><h2>Reader comments</h2><p>{CHATTER}</p></section></article>""",
    "nested comments": f"""<article>{BODY}
        <section>{f'<article><p>{CHATTER * 3}</p></article>' * 2}</section></article>""",
    "signed comments": f'<article>{BODY}<div class="yorumlar">{COMMENT_WITH_AUTHOR * 4}</div></article>',
    "other languages": f"""<article>{TITLE}<div class="publicidade"><p>{COOKIE_NOTICE}</p></div>{PARAGRAPHS}
        <div class="comentarios"><h3>Comentários</h3><p>{CHATTER}</p></div></article>""",
    "boxes in the article": f"""<article>{TITLE}<div class="ad-slot"><p>{CHATTER}</p></div>{PARAGRAPHS}
        <div class="social-share"><p>Share this story with your friends.</p></div>
        <div class="comment-list"><p>{CHATTER * 4}</p><p>{CHATTER * 4}</p></div></article>""",
    "sections in main": f"""{MENU}<main><section>{BODY.replace("<h2>", "</section><section><h2>")}</section>
        </main>{FOOT}""",
    "article named like boilerplate": f'{MENU}<article class="post sponsored">{BODY}</article>{FOOT}',
}


def test_min_cut_finds_lowest_cost_labeling():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (a, b, rng.randint(0, 5))
            for a, b in rng.choices(list(combinations(range(7), 2)), k=9)
        ]

        def cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(solve_min_cut(scores, edges)) == min(
            product((False, True), repeat=7), key=cost
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, weights):
    assert extract_page_text(LAYOUTS[layout], weights) == EXPECTED_TEXT


def test_ambiguous_block_takes_label_of_adjacent_blocks(weights):
    ambiguous_block = '<p><a href="/x">The whole report</a></p>'
    assert "report" in extract_page_text(
        f"<div><p>{FIRST}</p>{ambiguous_block}<p>{SECOND}</p></div>", weights
    )
    assert "report" not in extract_page_text(
        f"<div><p>{FIRST}<p>{SECOND}</div><div>{ambiguous_block}</div>", weights
    )


def test_keeps_inline_text_with_boilerplate_class(weights):
    html = f"""<article>{TITLE}<p><a class="related-link" href="/a">This study</a> and
        <a class="nav" href="/b">that one</a> agree on
        <span class="search-term">rivers</span><span hidden>, unseen</span>. {FIRST}</article>"""
    assert (
        extract_page_text(html, weights)
        == f"The title This study and that one agree on rivers. {FIRST}"
    )


def test_classifier_weights_override_class_names():
    html = f'<article>{BODY}<p class="promo">{COOKIE_NOTICE}</p></article>'
    assert (
        extract_page_text(html, list((PRIOR_WEIGHTS | {"in_boilerplate": -2}).values()))
        == f"{EXPECTED_TEXT} {COOKIE_NOTICE}"
    )
    assert list(PRIOR_WEIGHTS)[-len(LayoutFeatures._fields) :] == list(
        LayoutFeatures._fields
    )


def test_classifier_learns_to_keep_ambiguous_classes_used_in_articles(spark):
    html = f'{MENU}<article>{BODY}<p class="notice">{COOKIE_NOTICE}</p><p class="alert">{COOKIE_NOTICE}</p></article>'
    fitted_weights = fit_block_classifier(
        create_small_dataframe(
            spark, [(1, None, html)], "page_id long, url string, html string"
        )
    )
    assert extract_page_text(html, list(PRIOR_WEIGHTS.values())) == EXPECTED_TEXT
    assert (
        extract_page_text(html, fitted_weights)
        == f"{EXPECTED_TEXT} {COOKIE_NOTICE} {COOKIE_NOTICE}"
    )


def test_strips_markup_and_decodes_entities_once(weights):
    html = """<title>No</title><style>p{}</style><SCRIPT>a = "</p><article>no"</script >
        <article><h1>A&nbsp;&amp;amp;</h1>
        <p title="a > b">un<b>bro<!-- <p>no -->ken<br>1 < 2 &lt;i&gt; &#233;&#x41; &bogus;
        <p>\t x\n\ny </article>"""
    assert (
        extract_page_text(html, weights) == "A &amp; unbroken 1 < 2 <i> éA &bogus; x y"
    )


@pytest.mark.parametrize(
    "junk",
    ["<div>", "<b>", "</p>", "< ", "<p>x", "<a href=x>y", "&#" + "9" * 5000, "<div>x"],
)
def test_large_or_malformed_page_takes_linear_time(junk):
    html = (
        "<article><h1>Title</h1>"
        + junk * (200_000 // len(junk))
        + f"</article><article><p>{FIRST}"
    )
    start_time = time.process_time()
    assert extract_page_text(html, list(PRIOR_WEIGHTS.values())).endswith(FIRST)
    assert time.process_time() - start_time < 10


def test_fitting_adapts_weights_to_training_pages(spark):
    html = f"<article><div>{FIRST}</div><div>{SECOND}</div></article>"
    html += f"<footer>{'<p>Contact us.</p>' * 5}</footer>"
    pages = create_small_dataframe(
        spark, [(1, None, html)], "page_id long, url string, html string"
    )
    fitted_weights = dict(zip(PRIOR_WEIGHTS, fit_block_classifier(pages)))
    assert fitted_weights["is_paragraph"] < PRIOR_WEIGHTS["is_paragraph"] - 0.1
    assert fit_block_classifier(pages.limit(0)) == list(PRIOR_WEIGHTS.values())


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{LINKS}</nav><footer>{COOKIE_NOTICE}"),
        (3, BODY),
        (3, BODY),
    ]
    pages = create_small_dataframe(spark, rows, "page_id long, html string")
    result = extract_main_text(with_conflicting_columns(pages, "text"))
    assert_extra_columns_preserved(result)
    assert collect_multiset(result, "page_id", "text") == Counter(
        [(1, ""), (2, ""), (None, ""), (3, EXPECTED_TEXT), (3, EXPECTED_TEXT)]
    )
    assert extract_main_text(pages.limit(0)).collect() == []
