"""Extraction tests on full pages modeled on common CMS layouts. All article text and comments are synthetic."""

import pytest

from mergewright.llm.html_extraction import extract_page_text

FIRST_PARAGRAPH = "The harbour authority opened the new lock on Monday, after six years of work and two floods."
SECOND_PARAGRAPH = "Ships of up to two hundred metres can now pass at any tide, which pilots had long asked for."
THIRD_PARAGRAPH = (
    "The old lock will stay in use for small boats until its gates have to be replaced."
)
READER_COMMENT = "I have lived by the harbour all my life and I do not believe a word of these promises."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)
EXPECTED_TEXT = f"New lock {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"

PAGES = {
    "blog theme": (
        f"""<div id="page"><header id="masthead"><p class="site-title"><a href="/">Dockside</a></p>{LINKS}
        </header>
        <div id="content" class="site-content"><div id="primary"><main><article class="post category-social">
        <header class="entry-header"><h1 class="entry-title">New lock</h1></header><div class="entry-content">
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p><div class="sharing"><h3>Share this:</h3>{LINKS}</div></div>
        <footer class="entry-footer">Posted in <a href="/c">Ports</a></footer></article>
        <div class="comments-area"><h2>One thought</h2><ol><li><article><p>{READER_COMMENT}</p></article></ol></div>
        </main></div><div class="widget-area"><section class="widget"><h2>About</h2><p>{READER_COMMENT}</p></section>
        </div></div></div>""",
        EXPECTED_TEXT,
    ),
    "manual": (
        f"""<div class="related" role="navigation">{LINKS}</div><div class="document">
        <div class="body" role="main">
        <div class="section" id="new-lock"><h1>New lock</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="admonition note"><p class="admonition-title">Note</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="section" id="search-paths"><h2>Search paths</h2><p>{THIRD_PARAGRAPH}</p>
        <div class="highlight"><pre>open() <span class="comment"># slowly</span></pre></div></div></div></div>
        </div>
        <div class="footer">© The authors.</div>""",
        f"New lock {FIRST_PARAGRAPH} Note {SECOND_PARAGRAPH} Search paths {THIRD_PARAGRAPH} open() # slowly",
    ),
    "newspaper": (
        f"""<div class="consent-wall"><p>{READER_COMMENT}</p><button>Agree</button></div><nav>{LINKS}</nav>
        <article><h1>New lock</h1><p class="standfirst">{FIRST_PARAGRAPH}</p>
        <figure><img src="a"><figcaption>The gates</figcaption></figure><div class="story-body"><p>{SECOND_PARAGRAPH}</p>
        <div class="ad-container"><span>Advertisement</span></div><aside><h3>Read more</h3>{LINKS}</aside>
        <p>{THIRD_PARAGRAPH}</p></div><div class="newsletter-box"><p>Get our morning briefing by email.</p></div>
        </article>""",
        f"New lock {FIRST_PARAGRAPH} The gates {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}",
    ),
    "server form": (
        f"""<form id="aspnetForm"><div id="ctl00_Menu">{LINKS}</div><div id="ctl00_MainContent">
        <h2>New lock</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div>
        <div id="ctl00_Footer">All rights reserved by the harbour authority.</div></form>""",
        EXPECTED_TEXT,
    ),
    "generated classes": (
        f"""<div id="root"><div class="css-1x">{LINKS}</div><div class="css-2y"><div class="css-3z">
        <h1>New lock</h1></div><div class="css-4w"><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div>
        <div class="css-5v">{LINKS}<span>© 2025</span></div></div>""",
        EXPECTED_TEXT,
    ),
    "line breaks in a table": (
        f"""<table><tr><td class="menu">{LINKS}</td><td class="text"><b>New lock</b><br><br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}
        <br><br>{THIRD_PARAGRAPH}</td></tr><tr><td colspan=2><a href="/">Back</a></td></tr></table>""",
        EXPECTED_TEXT,
    ),
    "builder with its own footer": (
        f"""<div class="site-header"><div class="el-widget">{LINKS}</div></div><div class="el-section">
        <div class="el-widget"><h1>New lock</h1></div><div class="el-widget"><p>{FIRST_PARAGRAPH}</p></div>
        <div class="el-widget"><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div></div>
        <div class="site-footer"><div class="el-widget"><p>{READER_COMMENT}</p></div></div>""",
        EXPECTED_TEXT,
    ),
    "paper": (
        f"""<main><h1>New lock</h1><div id="abstract"><h2>Abstract</h2><p>{FIRST_PARAGRAPH} {FIRST_PARAGRAPH}</p></div>
        <div id="methods"><h2>Methods</h2><table><tr><th>Gate<td>12 m</table><p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH}</p></div>
        <div id="discussion"><h2>Discussion</h2><p>{THIRD_PARAGRAPH}</p></div></main>
        <div class="copyright">© 2025</div>""",
        f"New lock Abstract {FIRST_PARAGRAPH} {FIRST_PARAGRAPH} Methods Gate 12 m {SECOND_PARAGRAPH} {SECOND_PARAGRAPH} Discussion {THIRD_PARAGRAPH}",
    ),
    "portal": (
        f"""<div id="topo">{LINKS}</div><div class="materia"><h1 class="titulo">New lock</h1>
        <div class="texto">
        <p>{FIRST_PARAGRAPH}</p><div class="anuncio">Assine já!</div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div>
        <div class="leia-tambem">{LINKS}</div></div><div id="comentarios"><p>{READER_COMMENT}</p></div>
        <div id="rodape">Todos os direitos reservados</div>""",
        EXPECTED_TEXT,
    ),
    "hero above the article": (
        f"""<nav>{LINKS}</nav><main><div class="page-header"><h1>New lock</h1></div>
        <div class="row with-sidebar"><article class="col"><p>{FIRST_PARAGRAPH}</p><blockquote>{SECOND_PARAGRAPH}</blockquote>
        <p>{THIRD_PARAGRAPH}</p>
        </article><div class="col sidebar"><article><h3>Earlier</h3><p>{READER_COMMENT}</p></article></div></div>
        </main>""",
        EXPECTED_TEXT,
    ),
    "off-canvas frame": (
        f"""<div class="nav-wrapper menu-closed"><div class="nav">{LINKS}</div><div class="inner">
        <h1>New lock</h1>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div><div class="modal"><p>{READER_COMMENT}</p></div></div>""",
        EXPECTED_TEXT,
    ),
    "short note under many comments": (
        f"""<div class="post"><h2>New lock</h2><p>{FIRST_PARAGRAPH}</p></div><div class="comment-thread"><h3>Replies</h3>
        {f"<p>{READER_COMMENT}</p>" * 20}</div>""",
        f"New lock {FIRST_PARAGRAPH}",
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_exact_article_text(name, weights):
    html, expected = PAGES[name]
    assert extract_page_text(html, weights) == expected
