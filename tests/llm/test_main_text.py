"""Articles of pages with uncommon shapes. All pages are made up."""

import pytest

from lanewatch.llm.main_text import main_text

LONG = "The river runs past old mills, over stones, and under a bridge where children used to play in summer until rain came."
BODY = f"<p>{LONG}</p><p>{LONG}</p>"
TEXT = f"{LONG}\n{LONG}"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul>'


@pytest.mark.parametrize("page, text", [
    (f'<article class="post comments-open">{BODY}</article>', TEXT),
    (f"<form><nav>{MENU}</nav><article>{BODY}</article></form>", TEXT),
    (f"<form><div>{BODY}</div></form>", TEXT),
    (f'<div class="content has-sidebar">{BODY}</div>', TEXT),
    (f"<nav>{MENU}<article>{BODY}</article>", TEXT),
    (f'<article><p>{LONG}</p><div class="search-results"><p>{LONG}</p></div></article>', TEXT),
    (f"<div><h1>Old mills</h1><div>{BODY}</div><p>It rained.</p></div>", f"Old mills\n{TEXT}\nIt rained."),
    (f"<article><header><h1>Old mills</h1><p>By a writer</p></header>{BODY}</article>", f"Old mills\n{TEXT}"),
])
def test_article_is_found(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text


@pytest.mark.parametrize("extra", [
    f'<div class="comments">{BODY}</div>', f"<aside>{BODY}</aside>", f"<footer>{BODY}</footer>", f'<div id="cookie-notice">{LONG}</div>',
    "<form><label>Name</label><input></form>", f"<header><h1>Site</h1></header><nav>{MENU}</nav>"])
def test_surroundings_are_left_out(extra):
    assert main_text(f"<body>{extra}<article>{BODY}</article>{extra}</body>") == TEXT


def test_pages_without_an_article():
    assert main_text(None) == main_text("") == main_text("<form>Name <input></form>") == main_text(f"<nav>{MENU * 20}</nav>") == ""
