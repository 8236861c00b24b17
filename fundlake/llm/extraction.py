"""Extract the main text of web pages using per-host wrapper induction.

A host's most common tree is its *pattern*. Each page is aligned to the pattern by simple tree matching, which
assigns each text block to a *slot*. Text that appears in a slot on nearly all pages is template text. Slots with
varying text are content, and the region containing most of that text is the article. Menus, ads and comments
also vary; they are detected by link density, by their position outside the article, or by their markup.

Induction shuffles only hashes and sizes and uses standard aggregations over all pages, so it scales to hosts
of any size. A wrapper's size depends on the host's typical page, not on its page count.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.dom import parse, short_hash
from fundlake.llm.tasks import apply_text_kernel, text_or_empty
from fundlake.llm.tree_matching import assign_node_slots
from fundlake.llm.url_filter import extract_host
from fundlake.llm.wrappers import Wrapper, parse_shape
from fundlake.operators.skew import salted_join
from fundlake.scratch import ScratchDir, materialize

MIN_PAGES = 4
CONSTANT_SHARE = 0.8
LAYOUT_SHARE = 0.2

_BLOCK_TYPE = pa.struct(
    {"node": pa.int32(), "text": pa.int64(), "size": pa.int64(), "linked": pa.int64()}
)
_OUTLINE_TYPE = pa.struct({"shape": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)})


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row. Wrappers are induced from `pages` if not given.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines; `<br>` ends a block. A page with a null URL, or with no wrapper for its host, falls back to
    its own tree. Null or empty HTML yields empty text, and malformed HTML is parsed best-effort with no depth
    limit. Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select("page_id", "url", "html", _host())
    pages_with_wrapper = salted_join(
        pages_with_host,
        wrappers.select("host", "wrapper"),
        ["host"],
        by="page_id",
        how="left",
    )
    text = apply_text_kernel(
        _extract, "string", F.struct(text_or_empty("html"), "wrapper")
    )
    return pages_with_wrapper.select("page_id", "url", text.alias("text"))


def induce_wrappers(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    constant_share: float = CONSTANT_SHARE,
    layout_share: float = LAYOUT_SHARE,
) -> DataFrame:
    """Return one (host, pages, wrapper) row per host. Wrappers are JSON and can be stored for later crawls.

    A text counts as template text if it appears on at least `constant_share` of the pages that fill its slot,
    `layout_share` of the host's pages, and `min_pages` pages. Pages with identical blocks are deduplicated.
    If several trees are equally common, the largest becomes the pattern.
    """
    with ScratchDir(pages.sparkSession) as scratch:
        outlines = scratch.save(_parse_outlines(pages))
        shape_counts = outlines.groupBy("host", "shape").agg(
            F.count("*").alias("pages")
        )
        most_common_shape = F.expr(
            "max(struct(pages, length(shape), shape)).shape AS pattern"
        )
        patterns = scratch.save(
            shape_counts.groupBy("host").agg(
                most_common_shape, F.sum("pages").alias("host_pages")
            )
        )
        text_counts = _count_texts_by_slot(
            salted_join(outlines, patterns, ["host"], by="blocks")
        )

        is_common = f"pages >= {layout_share} * host_pages"
        candidate_expr = f"if({is_common} AND pages >= {min_pages}, struct(text, pages, size, linked), NULL)"
        slot_stats = text_counts.groupBy("host", "host_pages", "slot").agg(
            F.expr("sum(openings) AS pages"),
            F.expr("sum(size) AS size"),
            F.expr("sum(linked) AS linked"),
            F.expr(f"collect_list({candidate_expr}) AS common"),
        )
        constants = F.expr(
            f"filter(common, text -> text.pages >= {constant_share} * pages)"
        )
        slot_summary = F.struct(
            "slot",
            _usual("size"),
            _usual("linked"),
            F.sort_array("constants.text").alias("constants"),
        )
        by_host = (
            slot_stats.filter(is_common)
            .withColumn("constants", constants)
            .groupBy("host")
        )
        host_slots = by_host.agg(
            F.sort_array(F.collect_list(slot_summary)).alias("slots")
        ).join(patterns, "host")
        wrappers = host_slots.selectExpr(
            "host", "host_pages AS pages", "to_json(struct(pattern, slots)) AS wrapper"
        )
        return materialize(wrappers)


def _host() -> Column:
    return extract_host(text_or_empty("url")).alias("host")


def _usual(metric: str) -> Column:
    """Return a slot's per-page mean of `metric`, excluding its constant text."""
    return F.expr(
        f"round(({metric} - aggregate(constants.{metric}, 0L, (a, b) -> a + b)) / pages, 1) AS {metric}"
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Return the distinct (host, shape, blocks) rows, with each block's text replaced by its hash."""

    def parse_outline(page: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        shape, blocks = parse(page)
        sizes, link_chars = Counter(), Counter()
        for block in blocks:
            key = block.node, short_hash(block.text)
            sizes[key] += len(block.text)
            link_chars[key] += block.linked
        return json.dumps(shape, separators=(",", ":")), [
            (*key, sizes[key], link_chars[key]) for key in sorted(sizes)
        ]

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(parse_outline, html_batch.to_pylist()), _OUTLINE_TYPE)

    schema = "shape string, blocks array<struct<node: int, text: bigint, size: bigint, linked: bigint>>"
    pages_with_host = pages.select(_host(), "html").filter("host <> ''")
    parsed = pages_with_host.select(
        "host",
        apply_text_kernel(parse_batch, schema, text_or_empty("html")).alias("outline"),
    )
    return parsed.select("host", "outline.*").distinct()


def _count_texts_by_slot(outlines: DataFrame) -> DataFrame:
    """Count `pages` per slot and text. `openings` counts only a node's first text, so it sums to the slot's pages."""

    def align_batch(rows: pa.StructArray) -> pa.Array:
        align_shape = cache(
            lambda shape, pattern: assign_node_slots(
                parse_shape(shape), parse_shape(pattern)
            )
        )
        return pa.array(
            map(align_shape, *(column.to_pylist() for column in rows.flatten())),
            pa.list_(pa.int64()),
        )

    aligned = outlines.withColumn(
        "slots",
        apply_text_kernel(align_batch, "array<bigint>", F.struct("shape", "pattern")),
    )
    slot_blocks_expr = """transform(blocks, (block, i) -> struct(
        slots[block.node] AS slot, block.text, block.size, block.linked,
        NOT block.node <=> get(blocks, i - 1).node AS opens
    ))"""
    blocks = aligned.selectExpr("host", "host_pages", f"inline({slot_blocks_expr})")
    return blocks.groupBy("host", "host_pages", "slot", "text").agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(opens) AS openings"),
        F.expr("sum(size) AS size"),
        F.expr("sum(linked) AS linked"),
    )


def _extract(rows: pa.StructArray) -> pa.Array:
    load_wrapper = cache(Wrapper)
    pages, serialized_wrappers = (column.to_pylist() for column in rows.flatten())
    return pa.array(
        [
            load_wrapper(wrapper).extract(page)
            for page, wrapper in zip(pages, serialized_wrappers)
        ],
        pa.string(),
    )
