"""Tests for article extraction on synthetic pages with a variety of layouts."""

import html
import random
import re
import time

import pandas as pd
import pytest

from tests.llm.samples import sort_rows, prose, table
from tillhouse.llm import queries
from tillhouse.llm.main_text import extract_main_text, extract_article_text

# In each layout, {title} and {body} make up the article; everything else is boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1><p>{short}</p></header>{body}<footer>{short}</footer></article>
        <section id=comments>{comments}</section></main><aside><p>{long}</p></aside>
        <form><label>{short}</label><input></form><footer><p>{long}</p></footer>""",
    "named": """<div class=cookie-notice><p>{long}</p></div><div id=topNav>{menu}</div>
        <div class="layout has-sidebar"><div class=post><h1>{title}</h1><div class=entry>{body}
        <div class=share-box><p>{short}</p></div></div></div><div class=sidebar><p>{long}</p></div>
        <div class=comment-list>{comments}</div></div><div class=site-footer>{long}</div>""",
    "meaningless names": """<div class=c1>{menu}</div><div class=c2>{medium}</div><div class=c3>
        <div class=c4><h1>{title}</h1>{body}</div><div class=c5><h3>{short}</h3><p>{medium}</p>
        {menu}</div><div class=c6>{comments}</div></div><div class=c7><p>{medium}</p></div>""",
    "no names": """<div><div>{menu}</div><div><p>{medium}</p></div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>{medium}</div></div>""",
    "title apart": """<div class=k1>{menu}</div><div class=k2><h1>{title}</h1><div class=k3>{body}
        </div><div class=k4>{comments}</div></div><div class=k5><p>{medium}</p></div>""",
    "comments inside": """<div class=k1>{menu}</div><div class=k2><h1>{title}</h1>{body}
        <div class=k4><h3>{short}</h3>{comments}</div></div><div class=k5>{medium}</div>""",
    "bare comments": """<div class=k2><h1><a href=/here>{title}</a></h1><div class=k3>{body}</div>
        <div class=k4>{remarks}</div></div><div class=k5>{menu}</div>""",
    "teasers": """<main><article><h1>{title}</h1>{body}</article><article><p>{medium}</p></article>
        <article><h2><a href=/next>{short}</a></h2><p>{long}</p></article></main>""",
    "sections": """<section>{menu}</section><section><h1>{title}</h1>{body}</section>
        <section><h3>{short}</h3><p>{long}</p></section>""",
    "site name first": """<div class=k1><h1>{short}</h1><p>{medium}</p><p>{long}</p></div>
        <div class=k2><h2>{title}</h2>{body}</div><div class=k3><p>{long}</p></div>""",
    "table": """<table><tr><td colspan=3>{medium}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td><p>{medium}</p><tr><td colspan=3><p>{medium}</table>""",
    "flat": "<div>{menu}</div><div>{medium}</div><h1>{title}</h1>{body}<div><p>{medium}</p></div>",
    "all in a form": """<form id=page><div class=menu>{menu}</div><div class=story><h1>{title}</h1>
        {body}</div><div class=footer>{medium}</div></form>""",
}
# HTML templates for an article's text blocks.
BLOCK_MARKUP = {
    "paragraphs": ["<p>{}</p>"],
    "unclosed": ["<P>{}"],
    "mixed": [
        "<p>{}</p>",
        "<p>{}</p>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ],
    "divs": ["<div class=t9>{}</div>"],
    "wrapped": ["<div class=t8><p>{}</p></div>"],
}


def generate_page(seed: int, layout: str, markup: list[str]) -> tuple[str, str]:
    rng = random.Random(seed)
    title = prose(rng, 5).rstrip(".")
    subtitle = prose(rng, 3).rstrip(".")
    blocks = [prose(rng, count) for count in (70, 45, 12, 25, 2, rng.randint(20, 120))]
    html_blocks = [
        markup[i % len(markup)].format(text) for i, text in enumerate(blocks)
    ]
    blocks.insert(2, subtitle)
    html_blocks.insert(2, f"<h2>{subtitle}</h2>")
    links = "".join(f'<li><a href="/{n}">{prose(rng, 6)}</a>' for n in range(12))
    comments = "".join(
        f"<div class=u1><div class=u2>{prose(rng, 2)}</div><p>{prose(rng, 30)}</p></div>"
        for _ in range(rng.randint(1, 20))
    )
    sizes = {"short": 4, "medium": 25, "long": 200}
    boilerplate = {name: prose(rng, size) for name, size in sizes.items()}
    boilerplate["remarks"] = comments.replace("<div class=u2>", "<p><b>").replace(
        "</div><p>", "</b> "
    )
    body = layout.format(
        title=title,
        body="".join(html_blocks),
        menu=f"<ul>{links}</ul>",
        comments=comments,
        **boilerplate,
    )
    return f"<!DOCTYPE html><title>{title}</title><body>{body}", "\n\n".join(
        [title, *blocks]
    )


@pytest.mark.parametrize("markup", BLOCK_MARKUP)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout, markup):
    for seed in range(10):
        page, article = generate_page(seed, LAYOUTS[layout], BLOCK_MARKUP[markup])
        assert extract_article_text(page) == article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &copy</p>",
            "a &amp; b é😀 <p> ©",
        ),
        ("<p> one\n\ttwo<br>three <b>fo</b><i>ur</i> </p>", "one two three four"),
        ("<div>First, this.<br> <br>Then, that.</div>", "First, this.\n\nThen, that."),
        (
            '<script>s = "</p><p>no"</script><p title="a>b">Yes.<!-- <p>no --></p>',
            "Yes.",
        ),
        (
            "<p>Seen.<i hidden>No.</i><button>No.</button><p style='display: none'>No.",
            "Seen.",
        ),
        ("<p>Mid<span class=text-ad>Buy <span>now</span>!</span>way.", "Midway."),
        (
            "<p>See <a href=x>this</a> for 1 < 2, ok.<p>And",
            "See this for 1 < 2, ok.\n\nAnd",
        ),
        ("<p>Cut off in a tag.<a href='", "Cut off in a tag."),
        ("<p>Before.</p><script>never closed <p>No.", "Before."),
        ("No markup at all.", "No markup at all."),
        ("<nav><a href=/>Home</a></nav><footer>All rights reserved.</footer>", ""),
        ("<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>", ""),
        (
            "<div class=a><p>Tie, 1.</div><div class=b><p>Tie, 2.</div>",
            "Tie, 1.\n\nTie, 2.",
        ),
        (
            "<p>Huge &#" + "9" * 5000 + "; number.",
            "Huge \N{REPLACEMENT CHARACTER} number.",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_handles_minimal_and_malformed_pages(page, text):
    assert extract_article_text(page) == text


# In these templates, {0} is the headline and {1} to {3} are the article's blocks, in order.
MISLEADING_MARKUP = {
    "linked heading": "<article><h1>{0}</h1><p>{1}<h2><a href=/x>{2}</a></h2><p>{3}</article>",
    "linked quotation": "<main><h1>{0}</h1><p>{1}<blockquote><p><a href=/x>{2}</a></blockquote>"
    "<p>{3}</main>",
    "headings called headers": "<div class=a><h1 class=page-header>{0}</h1><p>{1}"
    "<h2 class=section-header>{2}</h2><p>{3}</div>",
    "row of column names": "<article><h1>{0}</h1><p>{1}<table><tr class=header><th>{2}<tr><td>{3}"
    "</table></article>",
    "header of a post": "<div class=post><header><h1>{0}</h1><p>{other}</header>"
    "<div class=b><p>{1}<p>{2}<p>{3}</div></div>",
    "open for comments": "<article class=comments-open><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>",
    "named after its sidebar": "<div class=sidebar-right><div class=a><h2>{0}</h2><p>{1}<p>{2}"
    "<p>{3}</div><div class=sidebar><p>{other}</div></div>",
    "short page in a form": "<form><div class=a><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div></form>",
    "captioned comments": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<section><h3>2 Comments</h3>"
    "<p>{other}<p>{other}</section></article>",
    "captioned advert": "<article><h1>{0}</h1><p>{1}<div class=x><b>Advertisement</b><p>{other}"
    "</div><p>{2}<p>{3}</article>",
    "labelled advert": "<article><h1>{0}</h1><p>{1}<div aria-label=Advertisement><p>{other}</div>"
    "<p>{2}<p>{3}</article>",
    "custom element": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}</p><cookie-notice><p>{other}</p>"
    "</cookie-notice></article>",
    "names in one word": "<article><h1>{0}</h1><p>{1}<div class=adslot><p>{other}</div><p>{2}"
    "<p>{3}<ol class=commentlist><li><p>{other}</ol></article>",
}


@pytest.mark.parametrize("markup", MISLEADING_MARKUP)
def test_misleading_markup_does_not_affect_extracted_text(markup):
    rng = random.Random(0)
    blocks = [prose(rng, count) for count in (5, 20, 4, 12)]
    body = MISLEADING_MARKUP[markup].format(*blocks, other=prose(rng, 12))
    page = f"<title>{blocks[0]}</title><div><a href=/>Home</a></div>{body}<div>All ours.</div>"
    assert extract_article_text(page) == "\n\n".join(blocks)


def test_heading_slug_ids_do_not_mark_content_as_boilerplate():
    page = """<article><section id=prices><h2 id=social-costs>Social costs</h2><p>High, we fear.
        </section><section id=market-share><h2>Market share</h2><p>Low, we hear.</section>
        <section id=cookie-notice><h2>Cookie notice</h2><p>No, not this.</section>
        <section id=related-posts><h2>Related posts</h2><p>No, nor this.</section></article>"""
    assert (
        extract_article_text(page)
        == "Social costs\n\nHigh, we fear.\n\nMarket share\n\nLow, we hear."
    )


def test_prefers_short_article_with_headline_over_longer_unmarked_notice():
    notice = prose(random.Random(0), 60)
    page = f"<article><h1>Closed</h1><p>Back soon, all.</article><div class=a><p>{notice}</div>"
    assert extract_article_text(page) == "Closed\n\nBack soon, all."


def test_standalone_advert_label_does_not_drop_article():
    text = prose(random.Random(0), 30)
    assert extract_article_text(
        f"<div class=a><p>Advertisement<p>{text}</div>"
    ).endswith(text)


def test_drops_unmarked_advert_between_paragraphs():
    first, second = (prose(random.Random(seed), 60) for seed in (1, 2))
    page = f"<div class=a><p>{first}</p><div class=b>Buy now, today!</div><p>{second}</p></div>"
    assert extract_article_text(page) == f"{first}\n\n{second}"


def test_keeps_all_sections_of_unequal_length():
    texts = [prose(random.Random(size), size) for size in (3, 200, 2, 9, 4, 40)]
    sections = "".join(
        f"<section id=s{n}><h2>{texts[n]}</h2><p>{texts[n + 1]}</p></section>"
        for n in (0, 2, 4)
    )
    page = f"<div class=a>{sections}</div><div class=b><p>Not this.</p></div>"
    assert extract_article_text(page) == "\n\n".join(texts)


def test_handles_fuzzed_markup():
    rng = random.Random(0)
    tags = (
        "p div a b li ul table tr td h1 span article br svg form header section".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        "<a href=x>",
        "<i hidden>",
        "text, more. ",
        "<",
        "&",
        "<!--",
        "-->",
    ] * 3
    for _ in range(3000):
        text = extract_article_text(
            "".join(rng.choices(fragments, k=rng.randrange(40)))
        )
        assert text == text.strip() and "\n\n\n" not in text


@pytest.mark.parametrize(
    "unfinished", ["</script ", "</script/", "<a x='>", "<!--", "&a"]
)
def test_parses_repeated_unterminated_markup_in_linear_time(unfinished):
    start_time = time.process_time()
    for opening_tag in ("<script>", "<nav>"):
        assert (
            extract_article_text(f"<p>Kept.</p>{opening_tag}{unfinished * 30_000}")
            == "Kept."
        )
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 20_000 + "<p>Long, very long.</p>" * 20_000
    rows = [
        (1, None, 7),
        (2, "", 7),
        (3, "<p>Hi.", 7),
        (3, "<p>Hi.", 7),
        (None, long_page, None),
    ]
    pages = table(spark, rows, "page_id long, html string, text int")
    actual = [row["text"] for row in sort_rows(extract_main_text(pages), "page_id")]
    assert actual == ["", "", "Hi.", "Hi.", "\n\n".join(["Long, very long."] * 20_000)]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, medium_dir):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{medium_dir}/pages.parquet").sort_values("page_id")
    actual = sort_rows(queries.page_texts(spark, medium_dir), "page_id")
    assert [row["text"] for row in actual] == pages.html.map(get_expected_text).tolist()
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
