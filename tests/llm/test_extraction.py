"""Tests for malformed HTML parsing, tree matching, and article extraction from synthetic sites."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.llm.dom import parse, short_hash
from fundlake.llm.extraction import extract_main_text, induce_wrappers
from fundlake.llm.tree_matching import match_trees, assign_node_slots
from fundlake.llm.wrappers import Wrapper
from fundlake.session import create_local_df
from tests.llm.corpus import sort_records, generate_text, with_clashing_columns

MARKUP = '<p> </p> <div> </div> <li> <td> <h1> <article> <nav> <svg> </svg> <a <!-- " > x'.split()
SIBLINGS = st.recursive(
    st.just(()),
    lambda children: st.lists(
        st.tuples(st.sampled_from("ab"), children), max_size=4
    ).map(tuple),
)


def pages(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "page_id bigint, url string, html string")
    )


def article(seed):
    return [
        generate_text(4, seed),
        *(generate_text(30, 1000 * seed + i) for i in range(1, 3 + seed % 4)),
    ]


def unmarked_page(seed):
    """Build a page laid out with plain `div`s, whose boilerplate is only detectable by comparing pages."""
    title, *paragraphs = article(seed)
    menu = "".join(
        f"<li><a href='/{word}'>{word}</a>" for word in generate_text(5, -seed).split()
    )
    banner = f"<div><h3>{generate_text(3, seed + 7)}</h3></div>" * (seed % 2)
    body = f"<h1>{title}</h1>{''.join(f'<p>{text}' for text in paragraphs)}<p>Please tell your friends."
    legal = f"<p>{generate_text(400, 0)}<p>{generate_text(2, seed + 9)}"
    return (
        f"<body>{banner}<div><ul>{menu}</ul></div><div>{body}</div><div>{legal}</div>"
    )


def marked_page(seed):
    title, *paragraphs = article(seed)
    comments = "".join(
        f"<article><p>{generate_text(200, -seed - i)}</p></article>" for i in range(3)
    )
    return f"""<html><head><title>{title}</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookie-notice">{generate_text(9, seed + 1)}</div><main>
        <article><header><h1>{title}</h1></header><div class="text"><p>{paragraphs[0]}</p>
        <div class="ad">{generate_text(9, seed + 2)}</div><p>{"</p><p>".join(paragraphs[1:])}</p></div></article>
        <section id="comments">{comments}</section><form><label>Name</label></form></main>
        <aside><p>{generate_text(50, seed + 3)}</p></aside><footer>{generate_text(9, seed + 4)}</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b> \n c&nbsp;&amp;&#233;&lt;p&gt;<br>d<p>e", "ab c &é<p>\nd\ne"),
        (
            '<script>"</p><p>no"</script><!-- <p>no --><P title="a > b">yes</P><STYLE>no',
            "yes",
        ),
        (
            "<p>1 < 2 <span hidden>no <span>no</span> no</span>and<button>no</button> on",
            "1 < 2 and on",
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></p><div style='display: none'><p>no</div>d",
            "a\nb\nc\nd",
        ),
        (
            "<h1><a href=x>Title</a></h1><p>text<ul><li><a href=x>menu</a></ul>",
            "Title\ntext",
        ),
        (
            "<form><h1>Title</h1><p>the whole page</p></form><form>search</form>",
            "Title\nthe whole page",
        ),
        (
            "<section><p>a</p></section><section><p>much longer</p></section>",
            "a\nmuch longer",
        ),
        ("&#" + "9" * 5000 + "; <p class='open", "\ufffd"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<p>kept<button>never closed", "kept"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template(html, text):
    assert Wrapper(None).extract(html) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in Wrapper(None).extract("".join(fragments)).splitlines()
    )


def test_matching_preserves_order_and_prefers_larger_overlap():
    def parse_tree(html):
        return parse(html)[0]

    pattern = parse_tree("<div><ul><li></ul></div><div><h1></h1><p><p></div>")
    page = parse_tree(
        "<div><p></div><div><ul><li><li></ul></div><div><h1></h1><p></div>"
    )
    assert match_trees(page, pattern) == (7, {1: 0, 2: 1})
    assert (
        assign_node_slots(page, pattern)[3:] == assign_node_slots(pattern, pattern)[1:]
    )


def flat(tree, parent=-1, index=0):
    nodes = [(tree[0], parent)]
    for child in tree[1]:
        nodes += flat(child, index, index + len(nodes))
    return tuple(nodes)


@cache
def most_paired(ours, theirs):
    """Return the maximum number of matched nodes between two sibling sequences, by exhaustive search."""
    if not ours or not theirs:
        return 0
    head_matches = (
        1 + most_paired(ours[0][1], theirs[0][1]) if ours[0][0] == theirs[0][0] else 0
    )
    return max(
        most_paired(ours[1:], theirs),
        most_paired(ours, theirs[1:]),
        head_matches + most_paired(ours[1:], theirs[1:]),
    )


@settings(deadline=None, max_examples=200)
@given(SIBLINGS, SIBLINGS)
def test_matching_maximizes_matched_nodes(ours, theirs):
    match_count, pairs = match_trees(flat(("page", ours)), flat(("page", theirs)))
    assert match_count - 1 == most_paired(ours, theirs)
    assert match_count - 1 == sum(
        most_paired((ours[i],), (theirs[j],)) for i, j in pairs.items()
    )
    assert [pairs[i] for i in sorted(pairs)] == sorted(set(pairs.values()))


def test_matches_tables_with_thousands_of_rows():
    rows = (("tr.odd", ()), ("tr.even", ())) * 2500
    assert (
        match_trees(flat(("table", rows[1:])), flat(("table", rows[:-1])))[0]
        == len(rows) - 1
    )


def test_matches_wide_and_deep_trees():
    siblings = tuple((f"p.name{i}", ()) for i in range(6000))
    assert (
        match_trees(flat(("div", siblings[1:])), flat(("div", siblings[:-1])))[0]
        == len(siblings) - 1
    )
    page, pattern = (
        parse("<div>" * 3000 + innermost)[0] for innermost in ("<h2></h2><p>", "<p>")
    )
    assert (
        assign_node_slots(page, pattern)[-1] == assign_node_slots(pattern, pattern)[-1]
    )


def test_extraction_handles_misleading_attributes_links_and_deep_nesting(spark):
    layout = "<nav><ul><li>{0}</ul></nav>%s<div class='comments'><p>{0} {0} {0}</div><footer>{0}</footer>"
    site_templates = [
        layout
        % "<article><h1>{1}</h1><p>{2}<p>closed at <span class='share-price'>{3}</span> today</article>",
        layout
        % "<article><h1>{1}</h1><p>{2}<section id='social-history'><p>closed at {3} today</section></article>",
        layout
        % "<div><h1>{1}</h1><div id='related-work'><p>{2}</div><p>closed at {3} today</div>",
        layout
        % "<div class='content-sidebar-wrap'><div><h2>{1}</h2><p>{2}<p>closed at {3} today</div></div>",
        layout
        % "<article><h1>{1}</h1><h3><a href='#more'>{2}</a></h3><p>closed at {3} today</article>",
        layout
        % "<div><h1>{1}</h1><p>{2}<p>closed at {3} today<div class='acme-comments'><p>{0}</div></div>",
        "<div>" * 3000 + layout % "<div><h1>{1}</h1><p>{2}<p>closed at {3} today</div>",
    ]
    page_texts = [
        (
            generate_text(60, -seed),
            generate_text(4, seed),
            generate_text(30, seed + 50),
            f"3.2{seed}",
        )
        for seed in range(1, 7)
    ]
    cases = [
        (host, template.format(*texts), texts)
        for host, template in enumerate(site_templates)
        for texts in page_texts
    ]
    records = [
        (page_id, f"http://{host}.example", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    actual = sorted(extract_main_text(pages(spark, records)).collect())
    assert [row.text for row in actual] == [
        "{1}\n{2}\nclosed at {3} today".format(*texts) for *_, texts in cases
    ]


def test_sample_extraction_is_unchanged_without_semantic_tags_and_classes(
    spark, data_root
):
    sample_df = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    stripped_df = sample_df.withColumn(
        "html",
        F.regexp_replace("html", "<(/?)(?:nav|article|footer|div)[^>]*>", "<$1div>"),
    )
    expected = {
        row.page_id: Wrapper(None).extract(row.html) for row in sample_df.collect()
    }
    assert {
        row.page_id: row.text for row in extract_main_text(stripped_df).collect()
    } == expected
    assert any(
        Wrapper(None).extract(row.html) != expected[row.page_id]
        for row in stripped_df.collect()
    )


def test_induced_wrapper_matches_reference_counts(spark):
    htmls = [unmarked_page(seed) for seed in range(1, 11)]
    parsed = [parse(page) for page in htmls]
    # Half the pages have a banner, so both trees are equally frequent and the larger one becomes the pattern.
    pattern = max((tree for tree, _ in parsed), key=len)
    text_counts = defaultdict(Counter)
    sizes = defaultdict(Counter)
    slot_texts = [
        (n, assign_node_slots(tree, pattern)[b.node], b.text)
        for n, (tree, blocks) in enumerate(parsed)
        for b in blocks
    ]
    for _, slot, text in set(slot_texts):
        text_counts[slot][text] += 1
    page_counts = Counter(slot for _, slot in {entry[:2] for entry in slot_texts})
    constants = {
        slot: {
            text
            for text, n in text_counts[slot].items()
            if n >= max(4, 0.8 * page_counts[slot])
        }
        for slot in page_counts
    }
    for _, slot, text in slot_texts:
        sizes[slot][text in constants[slot]] += len(text)

    (row,) = induce_wrappers(
        pages(spark, [(1, "http://a.example", page) for page in htmls + htmls[:3]])
    ).collect()
    wrapper = json.loads(row.wrapper)
    assert (row.pages, tuple(map(tuple, json.loads(wrapper["pattern"])))) == (
        10,
        pattern,
    )
    assert {
        slot["slot"]: (slot["size"], set(slot["constants"]))
        for slot in wrapper["slots"]
    } == {
        slot: (
            round(sizes[slot][False] / page_counts[slot], 1),
            set(map(short_hash, constants[slot])),
        )
        for slot in page_counts
    }


def test_templates_are_induced_per_host(spark):
    hosts = [
        ("hot.example", unmarked_page, 400),
        ("a.example", unmarked_page, 6),
        ("b.example", marked_page, 5),
    ]
    cases = [
        (host, make_page, seed)
        for host, make_page, count in hosts
        for seed in range(1, count + 1)
    ]
    records = [
        (page_id, f"http://{host}/{seed}", make_page(seed))
        for page_id, (host, make_page, seed) in enumerate(cases)
    ]
    actual = sorted(extract_main_text(pages(spark, records)).collect())
    assert [row.text for row in actual] == [
        "\n".join(article(seed)) for _, _, seed in cases
    ]
    assert Wrapper(None).extract(unmarked_page(1)) != actual[0].text


def test_precomputed_wrapper_applies_to_new_pages(spark):
    wrappers_df = induce_wrappers(
        pages(
            spark,
            [(seed, "http://a.example/", unmarked_page(seed)) for seed in range(1, 7)],
        )
    )
    (row,) = extract_main_text(
        pages(spark, [(1, "https://A.example/new", unmarked_page(99))]), wrappers_df
    ).collect()
    assert row.text == "\n".join(article(99))


def test_extraction_preserves_text_of_duplicate_pages_and_edge_case_rows(spark):
    long_text = generate_text(50_000, 1)
    expected = {
        marked_page(1): "\n".join(article(1)),
        None: "",
        "": "",
        "bare": "bare",
        f"<p>{long_text}": long_text,
    }
    records = [
        (page_id, "http://a.example/", html) for page_id, html in enumerate(expected)
    ]
    records += [records[0]] * 9 + [
        (7, None, marked_page(1)),
        (None, "no scheme", "bare"),
    ]
    actual = extract_main_text(pages(spark, records)).collect()
    assert sort_records(actual) == sort_records(
        (page_id, url, expected[html]) for page_id, url, html in records
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
