"""Main text extraction from web pages using the site style tree of Yi, Liu and Li (2003).

The pages of a host are merged so that elements with the same path become one node. A node's importance is how much its
presentation and content vary across pages, measured by entropy. Nodes that do not vary are boilerplate.

The tree is never collected on one machine. A node is a hash of host and path, and pages are merged by aggregating on
that hash, so a host of any size is distributed across the cluster. Each page is then joined to its own nodes' stats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from cratewise.llm.arrays import slice_batches
from cratewise.llm.joins import lookup_join, staged
from cratewise.llm.outline import PageOutline
from cratewise.llm.pruning import (
    ExtractionSettings,
    ScoredElement,
    select_content_elements,
)
from cratewise.llm.words import sanitize_text

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)"
STYLE_SCHEMA = (
    "page_id long, url string, layout long, text string, block_branches array<int>, nodes array<long>, "
    "branches array<struct<parent int, twin int, frame boolean, landmark boolean, headline boolean, chars long, "
    "link_chars long>>, traits array<struct<node long, trait long, chars long>>"
)

_DIGITS_PATTERN = re.compile(r"[0-9]+")


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _parse_page_style(page: dict) -> dict:
    """Parse a page into its outline, nodes and node features: a style (``chars`` = 0) and any text blocks."""
    outline = PageOutline(page["html"])
    nodes = []
    styles = {}
    for element in outline.branches:
        parent_hash = (
            nodes[element.parent] if nodes else _hash(page["host"] or page["html"])
        )
        nodes.append(_hash(f"{element.label} {element.ordinal}", parent_hash))
        styles.setdefault(nodes[-1], element.style)
    features = {(node, -_hash("/".join(style))): 0 for node, style in styles.items()}
    for element_index, text in outline.blocks:
        # Normalize digits so dates and counters don't make boilerplate look unique. Cells like "12 kg" are data.
        is_value_cell = (
            outline.branches[element_index].label.startswith("td")
            and text.count(" ") <= 1
        )
        normalized_text = text if is_value_cell else _DIGITS_PATTERN.sub("0", text)
        features[nodes[element_index], _hash(normalized_text)] = len(normalized_text)
    return page | {
        "layout": _hash(str(nodes)),
        "text": "\n".join(text for _, text in outline.blocks),
        "block_branches": [element_index for element_index, _ in outline.blocks],
        "nodes": nodes,
        "branches": list(map(vars, outline.branches)),
        "traits": [(*key, chars) for key, chars in features.items()],
    }


def extract_page_styles(pages: DataFrame) -> DataFrame:
    """Parse every page once. Pages with the same ``nodes`` have the same ``layout``."""
    schema = to_arrow_schema(StructType.fromDDL(STYLE_SCHEMA))

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            yield pa.RecordBatch.from_pylist(
                list(map(_parse_page_style, batch.to_pylist())), schema
            )

    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(url, HOST_PATTERN, 1)).alias("host")
    return pages.select(
        F.col("page_id").cast("long"), url, host, sanitize_text("html")
    ).mapInArrow(parse_pages, STYLE_SCHEMA)


def build_site_style_tree(styles: DataFrame) -> DataFrame:
    """Compute ``pages`` and ``styles`` counts and ``presentation`` and ``content`` importance for each ``node``.

    A feature found on ``k`` of a node's ``m`` pages has entropy ``log k / log m``. Importance is one minus the mean
    entropy, weighted by pages for presentation (which equals the entropy of the styles) and by characters for content.
    Duplicate pages are counted once.
    """
    feature_counts = (
        styles.select("traits")
        .distinct()
        .select(F.inline("traits"))
        .groupBy("node", "trait", "chars")
        .count()
    )
    is_style = F.col("chars") == 0
    count = F.col("count")
    page_count = F.sum(F.when(is_style, count))

    def compute_importance(weight: Column) -> Column:
        entropy = F.try_divide(
            F.sum(weight * F.log(count)), F.sum(weight) * F.log(page_count)
        )
        return F.round(1 - F.coalesce(entropy, F.lit(0)), 9)

    return feature_counts.groupBy("node").agg(
        page_count.alias("pages"),
        F.count_if(is_style).alias("styles"),
        compute_importance(F.when(is_style, count)).alias("presentation"),
        compute_importance(F.col("chars") * count).alias("content"),
    )


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for every input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    page order. Null, empty and boilerplate-only pages return empty text. A page without a host is treated as its own
    site and scored on its markup and links alone. If candidates for the main content tie on weight, the first is used.
    Duplicate rows get identical results. Other columns are ignored; empty input returns no rows.
    """

    def remove_boilerplate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = []
            for page in batch.select(
                ["text", "block_branches", "branches", "figures"]
            ).to_pylist():
                scored_elements = [
                    ScoredElement(**element, **stats)
                    for element, stats in zip(page["branches"], page["figures"])
                ]
                content_indices = select_content_elements(scored_elements, settings)
                blocks = zip(page["block_branches"], page["text"].split("\n"))
                texts.append(
                    "\n".join(
                        text
                        for element_index, text in blocks
                        if element_index in content_indices
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    styles = staged(extract_page_styles(pages))
    layout_nodes = (
        styles.select("layout", "nodes")
        .distinct()
        .select("layout", F.posexplode("nodes").alias("place", "node"))
    )
    node_stats = F.struct("pages", "styles", "presentation", "content").alias("rating")
    ordered_stats = F.sort_array(F.collect_list(F.struct("place", node_stats)))[
        "rating"
    ]
    layout_stats = (
        lookup_join(layout_nodes, build_site_style_tree(styles), ["node"], "inner")
        .groupBy("layout")
        .agg(ordered_stats.alias("figures"))
    )
    pages_with_stats = lookup_join(
        styles.drop("nodes", "traits"), layout_stats, ["layout"], "inner"
    )
    return pages_with_stats.mapInArrow(
        remove_boilerplate, "page_id long, url string, text string"
    )
