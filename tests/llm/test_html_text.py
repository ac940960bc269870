"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventlens.llm import html_text
from eventlens.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from eventlens.llm.queries import page_texts
from tests.llm.support import LONG_TEXT, sort_rows, generate_text
from tests.support import collect_by_key, create_df

BLOCKS = [
    "A headline",
    *(
        " ".join(generate_text(n, size).split())
        for n, size in enumerate([60, 2, 90, 40, 3])
    ),
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT = generate_text(99, 70)
ARTICLE_WITH_H2 = ARTICLE.replace("h1>", "h2>")
TOPICS = ["related-work", "binary-search", "social-impact", "market-share"]
SLOGAN = "All that the town talks about, brought to you every morning by the same three people since 1921."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}<footer>Tags</footer>"
    f"<article>{COMMENT}</article></article><aside>{COMMENT}</aside></main><footer>Imprint</footer>",
    "named": f'<div id="cookieNotice">{COMMENT}</div><div class="post tag-social">{ARTICLE}</div>'
    f"<div id=comments>{COMMENT * 9}</div>",
    "unnamed": f"<div><div>{LINKS}</div><div>Buy our soap now.</div><div>{ARTICLE}</div><div>{LINKS}</div>"
    f"<div><div><b>Kim</b><p>{COMMENT}</p></div></div><div>All rights reserved.</div></div>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><div>{ARTICLE}</div><div class="sidebar">{COMMENT}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>All rights reserved.</table>",
    "sections": f"{LINKS}<div><h1>{BLOCKS[0]}</h1>"
    + "".join(f"<section><p>{block}</section>" for block in BLOCKS[1:]),
    "paragraphs as divs": f"{LINKS}<div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + "</div><div>Bye</div>",
    "after an open anchor": f"{LINKS}<a name=top><div>{ARTICLE}</div>",
    "line breaks": f"{LINKS}<div>{'<br> <br/>'.join(BLOCKS)}</div>",
    "longer comments under a heading": f"<div><div>{ARTICLE}</div><div><h3>3 Comments</h3>"
    + f'<div class="c"><b>Kim</b><p>{COMMENT * 2}</p></div>' * 3,
    "comments within the article": f"<article>{ARTICLE}<section><h2>2 Responses</h2><p>{COMMENT}</section></article>",
    "lead and ending beside the body": f'<div class="post"><h1>{BLOCKS[0]}</h1>{PARAGRAPHS[0]}'
    f'<div class="body">{"".join(PARAGRAPHS[1:-1])}</div>{PARAGRAPHS[-1]}</div><p>All rights reserved.',
    "linked title": f'<article><h2><a href="/">{BLOCKS[0]}</a></h2>{"".join(PARAGRAPHS)}<p><a href="#">Top</a>',
    "title in a header of its own": f'<div class="post-header"><h1>{BLOCKS[0]}</h1></div><div>{"".join(PARAGRAPHS)}',
    "sections named after their topics": f"<article><h1>{BLOCKS[0]}</h1>{PARAGRAPHS[0]}"
    + "".join(
        f'<section id="{name}">{paragraph}</section>'
        for name, paragraph in zip(TOPICS, PARAGRAPHS[1:])
    ),
    "open for comments": f'{LINKS}<article class="post comments-open">{ARTICLE_WITH_H2}</article>',
    "in a wrapper for two columns": f'<div class="content-sidebar-wrap"><article>{ARTICLE_WITH_H2}</article><aside>{COMMENT}',
    "in a form, without a headline": f"<form>{LINKS}<div>{ARTICLE_WITH_H2}</div><footer>Imprint</footer></form>",
    "in a form, without any heading": f"<form>{LINKS}<div><p>{'<p>'.join(BLOCKS)}</div></form>",
    "before unmarked comments": f"<main><article>{ARTICLE}</article><div><b>Kim</b><p>{COMMENT}</div></main>",
    "unequal sections": "<main>"
    + "".join(f'<div id="s{n}"><p>{block}</div>' for n, block in enumerate(BLOCKS)),
    "grid": "<main>"
    + "".join(
        f'<div class="row"><div class="col"><p>{block}</div></div>' for block in BLOCKS
    ),
    "an inline advert": f'<article>{ARTICLE}<p><span class="ad"><b>Soap!</b></span></article>',
    "cut off within a tag": f'<div>{ARTICLE}<a href="/next',
    "interrupted": "<div>"
    + ARTICLE.replace(
        "</p><p>",
        f'</p><div class="ad">Soap!</div>{LINKS}<script>"</p>"</script><p hidden>x<p>',
        1,
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("step", "disabled"),
    [("smooth", lambda x: x), ("two_means_threshold", lambda _: 0)],
)
def test_removing_slogan_between_menus_requires_smoothing_and_clustering(
    monkeypatch, step, disabled
):
    blocks = [" ".join(generate_text(n, 50).split()) for n in range(6)]
    page = f"<div>{LINKS}<p>{SLOGAN}</p>{LINKS}</div><div><p>{'<p>'.join(blocks)}</div>"
    assert main_text(page).split("\n\n") == blocks
    monkeypatch.setattr(html_text, step, disabled)
    assert main_text(page).split("\n\n") == [SLOGAN, *blocks]


@pytest.mark.parametrize("around", ["main", "div"])
def test_keeps_short_sections(around):
    blocks = [
        (f"Part {size}", " ".join(generate_text(size, size).split()))
        for size in (30, 3_000, 40)
    ]
    sections = "".join(
        f'<section id="{title}"><h2>{title}</h2><p>{text}</section>'
        for title, text in blocks
    )
    assert main_text(f"{LINKS}<{around}>{sections}").split("\n\n") == [
        block for pair in blocks for block in pair
    ]


def test_keeps_linked_items_and_inline_text_with_boilerplate_class_names():
    sentence = '<p>The stock closed at <span class="share-price">12.50</span> <i class="share">today</i>.'
    linked_items = '<table><tr><td><a href="/a">Acme</a><td>7</table><ul><li><a href="/k">Kim</a><li><a href="/l">Lee</a>'
    expected = [*BLOCKS, "The stock closed at 12.50 today.", "Acme", "7", "Kim", "Lee"]
    assert (
        main_text(f"<article>{ARTICLE}{sentence}{linked_items}</article>").split("\n\n")
        == expected
    )


def test_selects_first_of_two_dissimilar_equal_length_candidates():
    first, second = (
        f'<div class="{name}"><p>{name * 300}<p>{name * 300}</div>' for name in "ab"
    )
    assert set(main_text(f"{first}{LINKS}{second}")) == {"a", "\n"}


def test_decodes_entities_and_collapses_whitespace():
    page = "<title>No</title><p>\n a&amp;b &lt;i&gt;\t&#x1D49C;<b>c</b>d<br>e <!--no--><a href=x>link</a>&eacute; </p>"
    assert main_text(page) == "a&b <i> 𝒜cd e linké"


def test_keeps_highlighted_code_and_sentences_with_links():
    ending = '<pre>x = 1 <span class="comment"># one</span></pre><p>Read <a href="/">the whole report</a>.'
    assert main_text(f"<article>{ARTICLE}{ending}").split("\n\n") == [
        *BLOCKS,
        "x = 1 # one",
        "Read the whole report.",
    ]


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<!--x", "<!-- >", "</", "<?", "<![", '<a b=">" ']
)
def test_repeated_unterminated_markup_does_not_stall_parser(unfinished):
    assert (
        main_text(f"<div>{ARTICLE}</div>{unfinished * 100_000}").split("\n\n") == BLOCKS
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    scores = np.log1p(smooth(np.array([0, 1, 0, 0, 0, 200, 2, 200, 0, 0, 0, 2, 0.0])))
    assert np.flatnonzero(scores >= two_means_threshold(scores)).tolist() == list(
        range(3, 10)
    )


def test_fuzzed_markup_yields_whitespace_normalized_blocks():
    parts = "< > </ <p> </p> <div> </div> <a <a> <br> <![ <![x]> <!-- --> <? <li> <td> <nav> <article>".split()
    parts += ["&#", "&#0;", "'", "word"]
    rng = random.Random(7)
    for page in [
        "<div>" * 20_000 + "deep",
        *(" ".join(rng.choices(parts, k=12)) for _ in range(3_000)),
    ]:
        assert all(
            block == " ".join(block.split()) for block in main_text(page).split("\n\n")
        )


def test_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        (3, "u", "x"),
        (3, "u", "x"),
    ]
    pages = create_df(
        spark,
        "page_id bigint, url string, html string, text string",
        [*rows, (4, "u", f"<p>{LONG_TEXT}")],
    )
    expected = [
        (1, "u", ""),
        (2, None, ""),
        (None, "u", ""),
        *rows[3:],
        (4, "u", " ".join(LONG_TEXT.split())),
    ]
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(data_root / "sf0.1/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: (text := extract_article(page["html"]), len(text))
        for page in pages
    }
    assert (
        collect_by_key(
            page_texts(spark, str(data_root / "sf0.1")), "page_id", "text", "n_chars"
        )
        == expected
    )
