"""Tests for main-text extraction on synthetic layouts, and for min-cut against brute force."""

from __future__ import annotations

import html
import itertools
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.html.classifier import BlockModel, fit_block_model
from tallyhouse.llm.html.extraction import SmoothnessPenalties, extract_main_text
from tallyhouse.llm.html.minimum_cut import find_source_side
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
)

LINES = ["A title", generate_prose(1, 48), "Yes", generate_prose(2, 36)]
ARTICLE_HTML = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS_HTML = "<ul>" + "<li><a href=/>Home page</a>" * 5 + "</ul>"
UNRELATED_HTML = f"<p>{generate_prose(3, 60)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"</main><aside><article>{UNRELATED_HTML}</article></aside><footer>{UNRELATED_HTML}</footer>",
    "named": f"<div id=topBar>{UNRELATED_HTML}</div><div class='post-body'>{ARTICLE_HTML}</div>"
    f"<div class='cookie_notice'>{UNRELATED_HTML}</div><div id=comments>{UNRELATED_HTML * 9}</div>",
    "interrupted": f"<article><header><h1>{LINES[0]}</h1></header><p>{LINES[1]}<div class=ad>"
    f"{UNRELATED_HTML}</div><p>{LINES[2]}<form><label>Mail</label></form><p>{LINES[3]}{LINKS_HTML}"
    f"<section class=comments><article>{UNRELATED_HTML}</article></section></article>",
    "unmarked": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Call us</div>"
    "<div>&copy; Somebody. All rights reserved.</div></div>",
    "opaque": f"<div class=x1>{UNRELATED_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4><div>{UNRELATED_HTML}</div></div></div>",
    "continued": f"<div class=c><h1>{LINES[0]}</h1><p>{LINES[1]}</div><div class=d>Buy now.</div>"
    f"<div class=c><p>{LINES[2]}<p>{LINES[3]}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=x>Up</a> | <a href=y>Down</a></table>",
    "wrapped": f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div><aside>Hi</aside></div></form>",
    "hidden": f"<title>T</title><script>'<p>x</p>'</script><style>p{{}}</style><!-- <p>no</p> -->"
    f"<article>{ARTICLE_HTML}<p hidden>no</p><div style='display: none'>{UNRELATED_HTML}</div>",
}


def extract_texts(spark, pages, *extract_args):
    pages_df = with_conflicting_columns(
        make_df(spark, list(enumerate(pages)), "page_id long, html string")
    )
    return [
        text
        for _, text in sorted_rows(
            extract_main_text(pages_df, *extract_args), "page_id", "text"
        )
    ]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search(r"(?s)<article>(.*)</article>", page["html"])[1].replace(
            "<b>", ""
        )
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.main_texts(spark, sample_dir)
    assert sorted_rows(result) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_default_and_fitted_models_handle_unseen_layouts(spark, sample_dir):
    fitted_model = fit_block_model(queries.read_table(spark, sample_dir, "pages"))
    assert fitted_model.is_paragraph > BlockModel().is_paragraph
    for model in (BlockModel(), fitted_model):
        texts = dict(
            zip(LAYOUTS, extract_texts(spark, LAYOUTS.values(), model), strict=True)
        )
        assert texts == dict.fromkeys(LAYOUTS, "\n".join(LINES))


def test_short_line_is_dropped_without_smoothness_penalties(spark):
    (unsmoothed_text,) = extract_texts(
        spark, [LAYOUTS["unmarked"]], BlockModel(), SmoothnessPenalties(0, 0)
    )
    assert "Yes" not in unsmoothed_text.split("\n")


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav>": "",
        "<article><p> a\n\t&amp;lt; <i>é</i>&#x41;&nbsp;b<br>c </span><p> </p>": "a &lt; éA b\nc",
        "<article>" + "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
        "<article>" + "<p>line" * 30_000: "\n".join(["line"] * 30_000),
        "<article><p>1 < 2 <![odd]><p>cut off <a href='": "1 < 2\ncut off",
        generate_prose(4, 60): generate_prose(4, 60),
    }
    assert extract_texts(spark, [*expected, None]) == [*expected.values(), ""]
    assert extract_texts(spark, []) == []
    assert fit_block_model(make_df(spark, [(None,)], "html string")) == BlockModel()
    df_with_text = make_df(spark, [("", "old")], "html string, text string")
    assert rows(extract_main_text(df_with_text)) == [("", "")]


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-6, 6) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(0, 4)) for _ in range(12)]
        costs = {
            labels: sum(
                abs(s)
                for s, label in zip(scores, labels, strict=True)
                if label != (s > 0)
            )
            + sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
            for labels in itertools.product([True, False], repeat=8)
        }
        assert tuple(find_source_side(scores, edges)) == min(costs, key=costs.get)
