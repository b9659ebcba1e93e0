"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyrail.llm import main_text as extraction
from tallyrail.llm import queries
from tallyrail.llm.main_text import (
    cluster_threshold,
    find_content_regions,
    extract_main_text,
    main_text,
    smooth,
)
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import kept_clashing_columns, with_clashing_columns
from tests.support import records, get_sample_data_dir

TITLE = "The river rises"
PARAGRAPHS_HTML = [
    "Rain fell for days on the hills. " * 9 + "End.",
    "It rose.",
    "Boats went out at dawn. " * 10 + "Back.",
]
PARAGRAPHS = "".join(f"<p>{block}</p>\n" for block in PARAGRAPHS_HTML)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section number {number}</a>' for number in range(6)
    )
    + "</ul>"
)
USER_COMMENT = "I was there and it was nothing like that, believe me. " * 4
COOKIE_NOTICE = (
    "We keep small files on your device to count visits, as our terms explain."
)

LAYOUTS = {
    "semantic": f"""<title>Site</title><header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>{TITLE}</h1><p>By a writer</p></header>{PARAGRAPHS}<div class="adBox">{COOKIE_NOTICE}</div>
        <form><p>{COOKIE_NOTICE}</p><input></form><section id="comments"><article><p>{USER_COMMENT * 9}</p></article></section>
        </article></main><aside><p>{USER_COMMENT}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "class names": f"""<div class="cookie-notice">{COOKIE_NOTICE}</div>
        <div class="page has-sidebar"><div id="menu">{NAV_LINKS_HTML}</div>
        <div class="post tag-cookies"><h1>{TITLE}</h1><div class="entry">{PARAGRAPHS}</div></div>
        <div class="sidebar"><p>{USER_COMMENT}</p></div></div>""",
    "no hints": f"""<div><div>{COOKIE_NOTICE} <a href="/ok">Fine</a></div><div>{NAV_LINKS_HTML}</div>
        <div><h1>{TITLE}</h1>{"".join(f"<div>{block}</div>" for block in PARAGRAPHS_HTML)}<div>{NAV_LINKS_HTML}</div></div>
        <div>{f"<div><div><b>Someone</b> wrote</div><div>{USER_COMMENT}</div></div>" * 3}</div><div>{COOKIE_NOTICE}</div></div>""",
    "long thread": f"""{NAV_LINKS_HTML}<div><h1>{TITLE}</h1><div><p>{PARAGRAPHS_HTML[0]}<div class="ad1">{COOKIE_NOTICE}</div><p>{PARAGRAPHS_HTML[1]}
        <p>{PARAGRAPHS_HTML[2]}</div></div><div>{f"<div><p>Someone wrote<p>{USER_COMMENT}</div>" * 12}</div>""",
    "flat": f"<p>Hello{NAV_LINKS_HTML}<h2>{TITLE}</h2>{PARAGRAPHS}{NAV_LINKS_HTML}<p>All rights kept",
    "long notice": f"<div>{COOKIE_NOTICE * 90}</div><article><h1>{TITLE}</h1>{PARAGRAPHS}</article>{COOKIE_NOTICE}",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS_HTML)}<td>{COOKIE_NOTICE}
        <tr><td colspan=3>All rights kept</table>""",
    "inside a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div><h1>{TITLE}</h1>{PARAGRAPHS}</div><footer>{COOKIE_NOTICE}</footer></form>",
    "form without a headline": f"<form><nav>{NAV_LINKS_HTML}</nav><div><h2>{TITLE}</h2>{PARAGRAPHS}</div></form>",
    "layout class": f"""<div class="layout-sidebar-right"><div class="menu">{NAV_LINKS_HTML}</div>
        <article><h2>{TITLE}</h2>{PARAGRAPHS}</article></div>""",
    "headline as a logo": f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap">
        <div><h1>{TITLE}</h1>{PARAGRAPHS}</div><aside><p>{USER_COMMENT}</p></aside></div>""",
    "long sidebar": f"""<div><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="sidebar-right"><nav>{NAV_LINKS_HTML}</nav>{f"<p>{USER_COMMENT}</p>" * 30}</div>""",
    "unclosed link": f'<a href="/">Home<a href="/us">About</a><div><h1>{TITLE}</h1>{PARAGRAPHS}</div>',
    "stray ends": f"{NAV_LINKS_HTML}<div><h1>{TITLE}</h1>{'</p>'.join(PARAGRAPHS_HTML)}</div>",
    "unclosed": f"<nav>{NAV_LINKS_HTML}<article><h1>{TITLE}</h1>{''.join(f'<p><b>{block}</span>' for block in PARAGRAPHS_HTML)}",
    "in parts": f"""{NAV_LINKS_HTML}<div><h1>{TITLE}</h1><div class="part"><p>{PARAGRAPHS_HTML[0]}<p>{PARAGRAPHS_HTML[1]}</div>
        <div class="sponsored">{COOKIE_NOTICE}</div><div class="part"><p>{PARAGRAPHS_HTML[2]}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == [TITLE, *PARAGRAPHS_HTML]


LONG = PARAGRAPHS_HTML[0]
OTHER = PARAGRAPHS_HTML[2]
UI_LABELS_HTML = "".join(
    f"<div>{label}</div>"
    for label in ("Print", "Font size", "12 May", "Saved", "Weather", "9 C")
)
# Pages whose article text is easily mistaken for boilerplate, paired with the expected blocks.
FULL_ARTICLE_CASES = {
    **{
        name: (
            f'<article><h1>{TITLE}</h1><p>{LONG}</p><section id="{name}"><h2>{heading}</h2><p>{text}</section>',
            [TITLE, LONG, heading, text],
        )
        for name, heading, text in [
            ("side-effects", "Harm", OTHER),
            ("related-work", "Others", "Few."),
            ("social-history", "Social history", OTHER),
            ("cookie-recipes", "Cookie recipes", OTHER),
        ]
    },
    "marked words": (
        f'<h1>{TITLE}</h1><p>{LONG} <span class="side-effect">Mud</span> and <i class="comment">more</i>.',
        [TITLE, f"{LONG} Mud and more."],
    ),
    "state of the article": (
        f'{NAV_LINKS_HTML}<article class="post comments-open"><h2>{TITLE}</h2>{PARAGRAPHS}</article>',
        [TITLE, *PARAGRAPHS_HTML],
    ),
    "state of the page": (
        f'<app-root class="nav-open"><nav>{NAV_LINKS_HTML}</nav><div><h2>{TITLE}</h2>{PARAGRAPHS}</div></app-root>',
        [TITLE, *PARAGRAPHS_HTML],
    ),
    "link and formula": (
        f'<div><p>{LONG}<p>See <a href="/r">the full report</a>.<div class="formula">h = 2t</div><p>{OTHER}</div>',
        [LONG, "See the full report.", "h = 2t", OTHER],
    ),
    "lead in the header": (
        f"<article><header><h1>{TITLE}</h1><p>{COOKIE_NOTICE}</p></header>{PARAGRAPHS}</article>",
        [TITLE, COOKIE_NOTICE, *PARAGRAPHS_HTML],
    ),
    "intro and body": (
        f'{NAV_LINKS_HTML}<h2>{TITLE}</h2><div class="intro">{USER_COMMENT}</div><div class="body">{PARAGRAPHS}</div>',
        [TITLE, USER_COMMENT.strip(), *PARAGRAPHS_HTML],
    ),
    "far headline": (
        f"<h1>{TITLE}</h1>{UI_LABELS_HTML * 9}<div>{PARAGRAPHS}</div>",
        [TITLE, *PARAGRAPHS_HTML],
    ),
    "sharing in the middle": (
        f'<article><p>{LONG}</p><div class="share-box"><p>Pass it on</p>{NAV_LINKS_HTML}</div>{NAV_LINKS_HTML}<p>{OTHER}<p>So.</article>',
        [LONG, OTHER, "So."],
    ),
}
DIV_ONLY_HTML = (
    UI_LABELS_HTML
    + "".join(f"<div>{block}</div>" for block in (LONG, "So.", "Yes.", OTHER))
    + UI_LABELS_HTML
)


@pytest.mark.parametrize("page", FULL_ARTICLE_CASES)
def test_preserves_all_article_text(page):
    markup, expected_blocks = FULL_ARTICLE_CASES[page]
    assert main_text(markup).split("\n\n") == expected_blocks


@pytest.mark.parametrize(
    "step, idle",
    [("smooth", lambda ratios, _: ratios), ("cluster_threshold", lambda _: 1e-9)],
)
def test_div_only_page_requires_smoothing_and_threshold(monkeypatch, step, idle):
    assert main_text(DIV_ONLY_HTML).split("\n\n") == [LONG, "So.", "Yes.", OTHER]
    monkeypatch.setattr(extraction, step, idle)
    assert main_text(DIV_ONLY_HTML).split("\n\n") != [LONG, "So.", "Yes.", OTHER]


def reference_content_mask(ratios):
    def sum_squared_deviations(values):
        return sum((value - sum(values) / len(values)) ** 2 for value in values)

    weights = {offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)}
    windows = [
        [(weights.get(i - center, 0), ratio) for i, ratio in enumerate(ratios)]
        for center in range(len(ratios))
    ]
    smoothed = [
        sum(weight * ratio for weight, ratio in window) / sum(weights.values())
        for window in windows
    ]
    roots = sorted([0] * len(ratios) + [math.sqrt(value) for value in smoothed])
    split_index = min(
        range(1, len(roots)),
        key=lambda i: sum_squared_deviations(roots[:i])
        + sum_squared_deviations(roots[i:]),
    )
    threshold = ((np.mean(roots[:split_index]) + np.mean(roots[split_index:])) / 2) ** 2
    labels = (
        (
            "-"
            if smoothed_ratio < threshold and raw_ratio < max(ratios)
            else "E" if raw_ratio >= threshold / 2 else "x"
        )
        for smoothed_ratio, raw_ratio in zip(smoothed, ratios)
    )
    return [
        label == "#"
        for label in re.sub(
            "E([Ex]*E)?", lambda match: "#" * len(match[0]), "".join(labels)
        )
    ]


@pytest.mark.parametrize("seed", range(20))
def test_pages_without_markup_hints_match_reference(seed):
    rng = random.Random(seed)
    length_ranges = (
        [(1, 12)] * rng.randint(0, 8)
        + [(150, 400), (1, 400), (150, 400)] * 3
        + [(1, 12)] * rng.randint(0, 8)
    )
    texts = ["x" * rng.randint(*bounds) for bounds in length_ranges]
    content_mask = reference_content_mask([len(text) / 2 for text in texts])
    page = "<body>" + "".join(f"<div>{text}</div>" for text in texts)
    assert main_text(page).split() == [
        text for text, is_content in zip(texts, content_mask) if is_content
    ]
    ratios = [rng.choice([0, 1, 5, 30, 200]) * rng.random() for _ in range(30)]
    assert find_content_regions(
        np.array(ratios), 1.0
    ).tolist() == reference_content_mask(ratios)


def test_selects_first_article_on_tie():
    first, second = (
        f"<div><p>{letter * 200}<p>{letter * 200}</div>" for letter in "ab"
    )
    assert set(main_text(f"<div>{first}</div>{NAV_LINKS_HTML}<div>{second}</div>")) == {
        "a",
        "\n",
    }


def test_fuzzed_markup_yields_only_page_text():
    rng = random.Random(0)
    tags = "div p h1 h2 article main header nav form li td section a span app-root br pre".split()
    attributes = [
        "",
        "",
        " class=ad",
        " class=side-box",
        " href=x",
        " id=comments",
        " hidden",
        " class=part",
    ]
    for _ in range(3000):
        fragments = (
            f"<{rng.choice(tags)}{rng.choice(attributes)}>",
            f"</{rng.choice(tags)}>",
            "x" * rng.choice([1, 90]),
        )
        page = "".join(
            rng.choice([f"<{rng.choice(tags)}{rng.choice(attributes)}>", *fragments])
            for _ in range(30)
        )
        assert set(main_text(page)) <= set("x \n")


@pytest.mark.parametrize(
    "wrapper",
    ["div class=comments-wrap", "div class=sidebar", "form class=signup", "footer"],
)
def test_boilerplate_only_page_yields_empty_text(wrapper):
    assert main_text(f"<{wrapper}><nav>{NAV_LINKS_HTML}</nav>{PARAGRAPHS}") == ""


def test_decodes_very_long_character_references():
    assert (
        main_text(f"<p>&#{'0' * 5000}65; &#{'7' * 5000}; &#{'0' * 5000};")
        == "A \ufffd \ufffd"
    )


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_content():
    page = """<p>A&nbsp;&amp;\n\t<i>b</i>c&#33;<br>d <script>x = "</p>";</script><!-- no --><span hidden>no</span>
        <a href="/">e</a></p><style>p {}</style><pre> f\n  g </pre><div style="display: none"><p>no</p></div>"""
    assert main_text(page) == "A & bc! d e\n\nf g"


def test_smoothing_keeps_short_line_between_long_lines():
    smoothed = smooth(np.array([2, 1, 2, 1, 1, 200, 3, 150, 1, 1, 2, 9.0]), 1.0)
    is_dense = smoothed >= cluster_threshold(smoothed)
    assert is_dense[5:8].all() and not is_dense[:3].any() and not is_dense[-2:].any()


@pytest.mark.parametrize(
    "start",
    ["<div>", "<blockquote>x", "<b>", "</p>", "<p", "<![", "<!--", "&#" + "9" * 5000],
)
def test_handles_pathological_markup(start):
    assert main_text(
        f"<p>{PARAGRAPHS_HTML[0]}</p>" + start * (100_000 // len(start))
    ).startswith(PARAGRAPHS_HTML[0])


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<html>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "plain",
        "plain",
        f"<article>{PARAGRAPHS * 3000}</article>",
    ]
    pages_df = with_clashing_columns(
        literal_frame(spark, [(page,) for page in pages], "html string")
    )
    actual = records(extract_main_text(pages_df.withColumn("text", lit(1))))
    assert [row["text"] for row in actual] == [
        "",
        "",
        "",
        "",
        "plain",
        "plain",
        "\n\n".join(PARAGRAPHS_HTML * 3000),
    ]
    assert all(map(kept_clashing_columns, actual))
    assert records(extract_main_text(pages_df.limit(0))) == []


def test_sample_page_text_matches_article_element(spark):
    pages_df = queries.read_table(spark, get_sample_data_dir("sf0.1"), "pages").select(
        "page_id", "html"
    )
    for page in records(
        queries.page_main_texts(spark, get_sample_data_dir("sf0.1")).join(
            pages_df, "page_id"
        )
    ):
        assert page["n_chars"] == len(page["text"])
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)).split()
            for part in re.split("</?(?:p|h1)>", article)
        )
        assert page["text"] == "\n\n".join(" ".join(block) for block in blocks if block)
