"""Test HTML-to-text rendering. All markup is synthetic, and much is deliberately malformed."""

import html
import random
import re
import tracemalloc
from itertools import product

import pytest

from halfstar.llm import jobs
from halfstar.llm.html_text import extract_text, render_page
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, to_tuples
from tests.llm.corpus import add_conflicting_columns
from tests.llm.plain_pages import StyledPage, generate_html_table

PAGES = {
    "blocks": (
        "<h1>A</h1><p>b\n  <b>c</b>d<p>e<br>f<div>g</div><div>h",
        "A\n\nb cd\n\ne\nf\n\ng\nh",
    ),
    "entities": ("a &amp; b&nbsp;&lt;c&gt; &#x1F642; 1 < 2", "a & b <c> 🙂 1 < 2"),
    "head": (
        "<head><title>t</title><script>a<p>b</script><style>p{}</style><!-- c -->d",
        "d",
    ),
    "lists": (
        "<ol start=9><li>a<li>b<ul><li>c<li><p>d</ul><li value=20>e<br>f<li><li>g</ol>h",
        "9. a\n10. b\n    - c\n\n    - d\n\n20. e\n    f\n22. g\n\nh",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "preformatted": (
        "a<pre>\n if x:\n\n   <b>y</b><br>z</pre>b  c",
        "a\n\n if x:\n\n   y\nz\n\nb c",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none'>c<b>d</b></span>e<template><p>f</template>"
        "<noscript>g</noscript><dialog>h</dialog>",
        "be",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "style sheet": (
        "<style>.x, p#y {display:none} @media print {.z {display:none}}</style>"
        "<p class='w x'>a<p id=y>b<p class=z>c<p class=x style='display:block'>d",
        "c\n\nd",
    ),
    "specificity": (
        "<style>.tab.active{display:block}.tab{display:none}</style>"
        "<div class='tab active'>a</div><div class=tab>b</div>",
        "a",
    ),
    "order and importance": (
        "<style>p{display:none}p{display:block}b{display:none!important}#x{display:inline}"
        "i{display:none;display:nonsense}</style><p hidden>a<b id=x style=display:inline>b</b><i>c",
        "a",
    ),
    "later sheet": (
        "<p class=x>a<p>b<div hidden><style>.x{display:none}</style></div>",
        "b",
    ),
    "descendants": (
        "<style>nav .x, ul>li+li, h1~h2{display:none}</style><nav><p><b class=x>a</b></nav>"
        "<b class=x>b</b><ul><li>c<li>d</ul><h2>e</h2><h1>f</h1><p>g<h2>h",
        "b\n\n- c\n\ne\n\nf\n\ng",
    ),
    "visibility in a sheet": (
        "<style>p{visibility:hidden}b{visibility:visible}i{visibility:inherit}</style>"
        "<p>a<b>b<i>c</i></b><i>d",
        "bc",
    ),
    "attributes and pseudo-classes": (
        "<style>[data-x='a,{'], a[href^=ad], li:nth-child(2n):not(.on), b:hover, i::before,"
        r".md\:off{display:none}</style><u data-x='a,{'>a</u><a href=ads>b</a><b>c</b><i>d</i>"
        "<u class=md:off>e</u><ul><li>f<li>g<li>h<li class=on>i",
        "cd\n\n- f\n- h\n- i",
    ),
    "screen width": (
        "<style>@import 'x';b{display:none}"
        "@media only screen and (min-width:48em){b{display:block}}"
        "@media (max-width:600px),print{i{display:none}}/* u{display:none} */</style>"
        "<style media=print>u{display:none}</style><i>a</i><b>b</b><u>c",
        "a\nb\nc",
    ),
    "details": (
        "<details>a<summary>b</summary><p>c</details><details open><summary>d</summary>e",
        "b\nd\ne",
    ),
    "hidden body": ("<body hidden><p>a", ""),
    "slashes": (
        "<script src=a />code</script>a<svg><title/><text>b</svg><p hidden />c",
        "ab",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>日本<td>100<tr><td><td>7</table>",
        "T\nname | n\n日本 | 100\n     | 7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<br>d<td>y</table>",
        "a | wide one | z\n  | b | c    | y\n  |   | d",
    ),
    "long row span": (
        "<table><tr><th>k<th>v<tr><td rowspan=120>a<td>b"
        + "<tr><td>b" * 119
        + "<tr><td>c<td>d",
        "k | v\na | b" + "\n  | b" * 119 + "\nc | d",
    ),
    "row span ends with its group": (
        "<table><thead><tr><th rowspan=999999999>k<th>v<tbody><tr><td>a<td>b</table>",
        "k | v\na | b",
    ),
    "row span of zero": (
        "<table><td rowspan=0>a<td>b<tr><td>c<tr><td>d",
        "a | b\n  | c\n  | d",
    ),
    "wide column span": (
        "<table><tr>" + "<td>x" * 60 + "<td>y<tr><td colspan=60>a<td>b",
        "x | " * 60 + "y\n" + "a".ljust(237) + " | b",
    ),
    "huge column span": (
        "<table><td colspan=999999999>a<td>b<tr><td>cc",
        "a     | b\ncc",
    ),
    "wide cell": (
        f"<table><td>{'x' * 100}<td>a<tr><td>y<td>b",
        f"{'x' * 100} | a\n{'y':100} | b",
    ),
    "deep list": (
        "<ul><li>a" * 300,
        "\n".join("  " * depth + "- a" for depth in range(300)),
    ),
    "deep table": (
        "<div>" * 2_000 + "<table><td>aa<td>b<tr><td>c<td>d",
        "aa | b\nc  | d",
    ),
    "table order": (
        "<table>stray<tfoot><td>f<tbody><td>b<thead><td>h</table>",
        "stray\nh\nb\nf",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a | b | c | d",
    ),
    "misnested": (
        "<b>a<p>b</b>c</p>d</i></div><td>e</p>f</body>g",
        "a\n\nbc\n\nde\n\nfg",
    ),
    "odd markup": (
        "<![x]>a<?y?><a title='>' href=/b/>b</a><!-->c&#" + "9" * 5_000,
        "abc\ufffd",
    ),
    "cut off": ("<p>a<a href='x", "a"),
}


@pytest.mark.parametrize("case", PAGES)
def test_layout(case):
    markup, expected = PAGES[case]
    assert render_page(markup) == expected


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><td>", "<ul><li>"])
def test_deep_nesting_preserves_word_order(opening):
    markup = "".join(f"{opening} w{i} <i hidden><u>no</u></i>" for i in range(5_000))
    assert re.findall(r"\w+", render_page(markup)) == [f"w{i}" for i in range(5_000)]


def test_peak_memory_for_staggered_rowspans_is_bounded_by_output_size():
    tracemalloc.start()
    try:
        text = render_page("<table>" + "<tr><td rowspan=9999>x" * 5_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert text == "\n".join("  | " * row + "x" for row in range(5_000))
    assert peak_bytes < 2.5 * len(text)


def test_exceeding_padding_limit_preserves_all_text():
    markup = "<ol><li>a<ul><li>b</ol><table><td>long<td>c<tr><td>d<td>e"
    assert render_page(markup) == "1. a\n   - b\n\nlong | c\nd    | e"
    assert render_page(markup, max_filler=10) == "1. a\n- b\n\nlong\nc\nd\ne"


def test_random_styled_pages_match_reference_css_cascade():
    rng, visible_counts = random.Random(0), []
    for _ in range(1_500):
        page = StyledPage(rng)
        assert re.findall(r"w\d+", render_page(page.markup())) == page.visible_words()
        visible_counts.append(len(page.visible_words()))
    assert 0.2 < sum(visible_counts) / len(visible_counts) / len(page.nodes) < 0.8


def test_random_tables_match_reference_grid():
    rng = random.Random(0)
    for _ in range(500):
        markup, columns = generate_html_table(rng)
        lines = render_page(markup).split("\n")
        offsets = {
            cell[0]: cell.start()
            for line in lines
            for cell in re.finditer(r"w\w+", line)
        }
        assert offsets.keys() == columns.keys()
        for a, b in product(columns, repeat=2):
            assert (offsets[a] < offsets[b]) == (columns[a].start < columns[b].start)
            assert (
                columns[a].stop > columns[b].start or offsets[a] + len(a) < offsets[b]
            )


def test_random_tag_soup_preserves_all_words():
    tags = "a b br caption dd div h1 hr li ol option p pre table tbody td th thead tr ul".split()
    rng = random.Random(0)
    for _ in range(1_500):
        random_tags = (rng.choice(["", "", "/"]) + rng.choice(tags) for _ in range(30))
        markup = "".join(f"<{tag}> w{i} " for i, tag in enumerate(random_tags))
        assert sorted(re.findall(r"w\d+", render_page(markup))) == sorted(
            re.findall(r"w\d+", markup)
        )


def test_extract_text_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>word" * 300_000),
    ]
    pages_df = add_conflicting_columns(
        small_table(spark, rows, "page_id long, html string")
    )
    rendered_df = extract_text(pages_df.selectExpr("*", "'old' AS text"))
    assert rendered_df.columns == [*pages_df.columns, "text"]
    assert_same_rows(
        rendered_df.select("page_id", "text"),
        [
            (1, ""),
            (2, ""),
            (None, "a"),
            (3, "b"),
            (3, "b"),
            (4, "\n\n".join(["word"] * 300_000)),
        ],
    )
    assert to_tuples(extract_text(pages_df.limit(0))) == []


def test_job_extracts_all_body_text_without_a_shuffle(spark, small):
    rendered_df = jobs.page_texts(spark, small)
    assert "Exchange" not in get_physical_plan(rendered_df)
    texts = dict(to_tuples(rendered_df.select("page_id", "text")))
    for page_id, markup in to_tuples(run_sql(small, "SELECT page_id, html FROM pages")):
        body = re.sub(r"(?s)<!--.*?-->|<[^>]*>", "", markup[markup.index("<body") :])
        assert re.sub(r"[\s-]", "", texts[page_id]) == re.sub(
            r"[\s-]", "", html.unescape(body)
        )
