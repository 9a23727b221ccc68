"""Articles in ordinary page layouts, and broken markup. All pages are made up for the test."""

import time

import pytest

from listenlab.llm import main_text
from listenlab.llm.html_blocks import blocks_of

FIRST = "The committee met on Tuesday to discuss the new bridge, which has been delayed for over two years."
SECOND = "Engineers say that the river bed is softer than expected, and the pillars must be longer. Work may start again in May."
THIRD = "Residents are divided: some want the bridge soon, others would rather keep the ferry."
TITLE = "Bridge over the river delayed again"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
WHOLE = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li><li><a href="/c">Contact</a></li></ul>'
LAYOUTS = {
    "mediawiki": (f'<body class="mediawiki ltr"><div id="mw-page-base"></div><div id="content" class="mw-body" role="main"><h1 id="firstHeading" class="firstHeading">{TITLE}</h1><div id="bodyContent" class="vector-body"><div id="mw-content-text" class="mw-body-content"><div class="mw-parser-output">{BODY}</div></div></div></div><div id="mw-navigation"><nav id="p-personal">{MENU}</nav></div><footer id="footer"><ul><li>This page was last edited on 3 May.</li></ul></footer>', WHOLE),
    "generated": (f'<div class="css-1x2 e3k"><div class="css-9ab"><h1>{TITLE}</h1>{BODY}</div></div>', WHOLE),
    "generated_nav": (f'<div class="css-k2"><div class="css-77 xq">{MENU}</div><div class="css-9ab"><h1>{TITLE}</h1>{BODY}</div></div><footer>© 2024 The Daily</footer>', WHOLE),
    "plain": (f'<body><h1>{TITLE}</h1>{BODY}</body>', WHOLE),
    "unnamed": (f'<html><body><nav>{MENU}</nav><div><div><h1>{TITLE}</h1>{BODY}</div></div><footer><p>All rights reserved.</p></footer></body></html>', WHOLE),
    "article": (f'<header><a href="/">The Daily</a></header><main><article><header><h1>{TITLE}</h1></header>{BODY}</article></main><aside><h3>Related</h3>{MENU}</aside>', WHOLE),
    "wordpress": (f'<div id="page" class="hfeed site"><header id="masthead" class="site-header"><a href="/">Blog</a></header><div id="content" class="site-content"><article id="post-12" class="post type-post"><h1 class="entry-title">{TITLE}</h1><div class="entry-content">{BODY}</div></article><div id="comments" class="comments-area"><ol class="comment-list"><li class="comment"><p>Great post, thank you for writing it!</p></li></ol></div></div></div>', WHOLE),
    "table": (f'<table width="100%"><tr><td class="menu">{MENU}</td><td class="content"><h1>{TITLE}</h1>{BODY}</td></tr></table>', WHOLE),
    "code": (f'<main class="docs"><h1>{TITLE}</h1><p>{FIRST}</p><pre><code>make bridge --length 20</code></pre><p>{SECOND}</p></main>', "\n\n".join([TITLE, FIRST, "make bridge --length 20", SECOND])),
    "figure": (f'<article><h1>{TITLE}</h1><figure><img src="a.png"><figcaption>The river bank in spring.</figcaption></figure>{BODY}</article><div class="newsletter"><p>Sign up for our newsletter</p></div>', "\n\n".join([TITLE, "The river bank in spring.", FIRST, SECOND, THIRD])),
    "cookie": (f'<div id="cookie-banner"><p>We use cookies to improve your visit. Please accept them.</p></div><div class="story-body"><h1>{TITLE}</h1>{BODY}</div><div class="share"><a href="#">Share</a><a href="#">Tweet</a></div>', WHOLE),
    "list": (f'<section class="post"><h2>{TITLE}</h2><p>{FIRST}</p><ul><li>{SECOND}</li><li>{THIRD}</li></ul></section><section class="related"><a href="#">More on bridges</a></section>', WHOLE),
}


def test_articles_are_whole_in_ordinary_layouts(spark, sf001):
    given = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html")
    made = spark.createDataFrame([(-k - 1, name, page) for k, (name, (page, _)) in enumerate(LAYOUTS.items())], given.schema)
    pages = given.limit(300).unionByName(made).unionByName(made).selectExpr("*", "1 AS text", "'x' AS n_chars")
    found = main_text.extract(pages).where("page_id < 0").collect()
    assert len(found) == 2 * len(LAYOUTS)
    assert {r.url: r.text for r in found} == {name: text for name, (_, text) in LAYOUTS.items()}
    assert main_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<div>x", "<b ", "<b>x", "<div class=a>", "<p", "<li><b>", "<!-- ", "<a href='"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.process_time()
    blocks_of(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10
