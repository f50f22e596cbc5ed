"""The main text of pages whose furniture stands within the content, and of pages without a marked article."""

from __future__ import annotations

import time

import pytest

from marketstar.llm import main_text

STORY = [f"Paragraph {i} of the story, which is long enough; it has commas, and it ends here." for i in range(6)]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)
REMARK = "<p>What a nice text, thank you. I read it twice, and liked it!</p>"


def extracted(page):
    return [b.text for b in main_text.content(main_text.parse(page))]


@pytest.mark.parametrize("name", ["post-comments", "comment-12", "sidebar-left", "cookie-banner", "relatedPosts", "ad", "comments__list"])
@pytest.mark.parametrize("outer", ["main", "article", 'div class="post"'])
def test_named_parts_of_the_content_go(name, outer):
    page = f'<body><nav>Home</nav><{outer}><h1>Title</h1>{PARAGRAPHS}<div class="{name}">{REMARK}</div></{outer.split()[0]}></body>'
    assert extracted(page) == ["Title", *STORY]


def test_many_comments_do_not_replace_the_story():
    page = f'<main>{PARAGRAPHS}<section id="comments">{REMARK * 60}</section></main>'
    assert extracted(page) == STORY


@pytest.mark.parametrize("around", ["<main>{}<article>Read our next story, too.</article></main>", "<main>{}</main><article><p>Read on, please.</p></article>",
                                    "<div>{}</div><article><p>Read our next story.</p></article>", "<main><article>{}</article><article><a href=1>Next</a></article></main>"])
def test_teasers_go(around):
    assert extracted(f"<body>{around.format(PARAGRAPHS)}</body>") == STORY


def test_stories_of_equal_weight_all_stay():
    assert extracted(f"<main><article>{PARAGRAPHS}</article><article>{PARAGRAPHS}</article></main>") == STORY * 2


def test_anchors_say_nothing_about_headings_and_paragraphs():
    page = f'<article><h2 id="comments">On comments</h2>{PARAGRAPHS}<p id="share">Share prices fell.</p></article>'
    assert extracted(page) == ["On comments", *STORY, "Share prices fell."]


def test_a_title_before_the_article_stays_and_links_beside_it_go():
    page = f"<main><h1>Title</h1><article>{PARAGRAPHS}</article><ul><li><a href=1>More</a><li><a href=2>And more</a></ul></main>"
    assert extracted(page) == ["Title", *STORY]


def test_content_directly_in_the_body():
    page = f"<body><ul><li><a href=1>Home</a><li><a href=2>News</a></ul><h1>Title</h1>{PARAGRAPHS}<ul><li><a href=3>Contact</a></ul></body>"
    assert extracted(page) == ["Title", *STORY]


def test_a_form_around_the_page_is_no_form_to_fill_in():
    page = f"<form id=aspnetForm><header>Site</header><div>{PARAGRAPHS}</div><form>Your name, please.</form></form>"
    assert extracted(page)[:6] == STORY
    assert extracted(f"<article>{PARAGRAPHS}<form>Your name, please.</form></article>") == STORY


@pytest.mark.parametrize("page", ["", " ", "<p>", "<ul><li><a href=1>Home</a></ul>", "<nav>Home, sweet home.</nav>", "</p></div>", "<div"])
def test_pages_without_content(page):
    assert extracted(page) == []


@pytest.mark.parametrize("open_", ["<div>", "<b>", "<div class=ad>", "<article>", "<li>", "<p><a href=1>", "<form>", "</div>"])
def test_time_grows_with_the_page_only(open_):
    start = time.process_time()
    extracted((open_ + "Some text. ") * 40_000)
    assert time.process_time() - start < 10
