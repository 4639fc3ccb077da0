"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree whose nodes are layout positions. A node's
*presentation* importance is the entropy of its styles across pages, and its *content* importance is
one minus the entropy of its text blocks' distribution over pages. Content repeated across a site
scores near 0, and content unique to each page scores near 1. Low-importance branches are pruned.

The tree is a table with one row per node, built by aggregation, so no task ever holds a whole site.

Entropy cannot distinguish a comment from an article, and gives no signal for single-page sites, so
markup is used as a prior: link text and elements marked up as menus, adverts, comments and similar
boilerplate have zero importance, and an article element limits the search scope.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, struct

from tapwatch.functions.expressions import aliased_columns
from tapwatch.llm.batches import Columns, map_batches, temp_column_name, slice_by_bytes
from tapwatch.llm.dom import DIGITS, Box, Page, fingerprint
from tapwatch.operators.relational import null_safe_join
from tapwatch.session import stage, stage_result

_SITE_KEY = r"xxhash64(lower(regexp_extract(string(url), r'^(?:[^:/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]*)', 1)))"
_HAS_HOST = r"string(url) RLIKE r'^(?:[^:/?#]*:)?//[^/?#:]'"
_SITE_OR_PAGE_KEY = f"IF({_HAS_HOST}, {_SITE_KEY}, xxhash64(string(html)))"
_PAGE_KEY = f"xxhash64({_SITE_OR_PAGE_KEY}, string(html))"
_OUTLINE_SCHEMA = "page long, nodes array<long>, styles array<long>, blocks array<struct<node: long, block: long, chars: int>>"
_ATTENUATION = 0.9
_MIN_REFERENCE_IMPORTANCE = 0.1
_TEMPLATE_CHARS = 100


class StyleNode(NamedTuple):
    """Statistics for one layout position, aggregated over a site's pages."""

    n_styles: int = 0
    presentation: float = 1.0
    content: float = 1.0


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, min_pages: int = 2
) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``: whitespace-normalised blocks joined by blank lines.

    A branch is pruned if its importance is below ``threshold`` times that of the page's primary
    content. Nodes that appear on fewer than ``min_pages`` pages get full importance. Identical pages
    on a host, including duplicate rows, are counted once and get the same text.

    Null or empty HTML yields empty text, and there is no limit on length or nesting depth. A page whose
    ``url`` is null or has no host is treated as its own site. Ties between branches go to the first, and
    empty input gives empty output. Other columns pass through unchanged, including nulls; an existing
    ``text`` column is overwritten.
    """
    keyed = pages.select(
        *aliased_columns(page=_PAGE_KEY, site=_SITE_OR_PAGE_KEY, html="string(html)")
    )
    page_nodes = stage_result(
        pages.sparkSession, lambda: _nodes_by_page(keyed, min_pages)
    )

    @arrow_udf("string")
    def extract_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for sites, html_docs, trees in batches:
            for chunk in slice_by_bytes(html_docs):
                kind_cache = {}
                rows = zip(
                    *(column[chunk].to_pylist() for column in (sites, html_docs, trees))
                )
                texts = []
                for site, html, tree in rows:
                    nodes = defaultdict(
                        StyleNode,
                        {node.pop("node"): StyleNode(**node) for node in tree or []},
                    )
                    texts.append(
                        extract_page_text(
                            Page(site, html or "", kind_cache), nodes, threshold
                        )
                    )
                yield pa.array(texts, pa.string())

    key_col = temp_column_name()
    tree_col = temp_column_name()
    # Force a sort-merge join: the nodes compress so well that Spark's file size estimate would broadcast far too much.
    joined = pages.join(
        page_nodes.toDF(key_col, tree_col).hint("merge"),
        expr(_PAGE_KEY) == col(key_col),
        "left",
    )
    return joined.withColumn(
        "text",
        extract_text_udf(expr(_SITE_OR_PAGE_KEY), expr("string(html)"), tree_col),
    ).drop(key_col, tree_col)


def _nodes_by_page(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return the site style tree nodes that appear on each distinct page."""
    outlines = stage(
        map_batches(pages, _extract_outlines, _OUTLINE_SCHEMA).dropDuplicates(["page"])
    )
    tree = stage(_build_style_tree(outlines, min_pages))
    page_nodes = null_safe_join(
        outlines.selectExpr("page", "explode(nodes) AS node"), tree, ["node"]
    )
    return page_nodes.groupBy("page").agg(
        collect_list(struct("node", *StyleNode._fields)).alias("nodes")
    )


def _build_style_tree(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return one row per node. Entropies use the node's page count as the log base, so they lie between 0 and 1."""
    style_counts = (
        outlines.selectExpr("inline(arrays_zip(nodes, styles)) AS (node, style)")
        .groupBy("node", "style")
        .count()
    )
    node_stats = style_counts.groupBy("node").agg(
        *aliased_columns(
            pages="sum(count)", n_styles="count(*)", order="sum(count * ln(count))"
        )
    )
    blocks = outlines.selectExpr("inline(blocks)").groupBy("node", "block")
    block_counts = blocks.agg(*aliased_columns(n="count(*)", chars="sum(chars)"))
    content_entropy = block_counts.groupBy("node").agg(
        *aliased_columns(spread="sum(chars * ln(n)) / sum(chars)")
    )
    return (
        node_stats.filter(f"pages >= {max(min_pages, 2)}")
        .join(content_entropy, "node", "left")
        .selectExpr(
            "node",
            "n_styles",
            "round(1 - order / pages / ln(pages), 4) AS presentation",
            "round(1 - coalesce(spread, 0) / ln(pages), 4) AS content",
        )
    )


def _extract_outlines(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield hashes of each page's nodes, their styles, and its distinct text blocks."""
    for chunk in slice_by_bytes(batch["html"]):
        kind_cache = {}
        outlines = {
            "page": batch["page"][chunk],
            "nodes": [],
            "styles": [],
            "blocks": [],
        }
        for site, html in zip(
            batch["site"][chunk].to_pylist(), batch["html"][chunk].to_pylist()
        ):
            page, char_counts = Page(site, html or "", kind_cache), Counter()
            for box, block in page.blocks:
                # Mask digits so that short blocks differing only in dates or counters hash the same.
                normalised = (
                    DIGITS.sub("0", block) if len(block) <= _TEMPLATE_CHARS else block
                )
                char_counts[box.node, fingerprint(normalised)] += len(block)
            outlines["nodes"].append([box.node for box in page.boxes])
            outlines["styles"].append(
                [fingerprint(" ".join(box.style)) for box in page.boxes]
            )
            outlines["blocks"].append(
                [(*key, count) for key, count in char_counts.items()]
            )
        yield outlines


def extract_page_text(page: Page, nodes: dict[int, StyleNode], threshold: float) -> str:
    """Return the text blocks in a page's important branches, joined by blank lines."""
    char_counts = {box: sum(map(len, box.blocks)) for box in page.boxes}
    boxes = _remove_boilerplate(page.boxes, char_counts)
    content_scores = {
        box: nodes[box.node].content * max(1 - box.link_chars / char_counts[box], 0)
        for box in boxes
        if char_counts[box]
    }
    if not content_scores:
        return ""
    weights = {
        box: (importance + 1e-3) * char_counts[box]
        for box, importance in content_scores.items()
    }
    articles = _find_article_elements(boxes, weights)
    boxes = _subtree_elements(boxes, articles) if articles else boxes
    primary_box = max(
        (box for box in boxes if box in weights), key=weights.get, default=None
    )
    if primary_box is None:
        return ""

    cutoff = threshold * (
        content_scores[primary_box]
        if articles
        else max(content_scores[primary_box], _MIN_REFERENCE_IMPORTANCE)
    )
    composite_scores = _composite_importance(boxes, nodes, content_scores, char_counts)
    parents = {box.parent for box in composite_scores}
    # A parent's own text must pass on content score alone, since its children would inflate its composite score.
    important = {
        box: weights[box]
        for box in boxes
        if box in content_scores
        and (
            content_scores[box] >= cutoff
            or (box not in parents and composite_scores[box] >= cutoff)
        )
    }
    if articles:
        selected = {*important, *articles, *(box for box in boxes if box.has_title)}
    else:
        selected = important.keys() & _subtree_elements(
            boxes, {_find_title_container(boxes, important)}
        )
    return "\n\n".join(block for box, block in page.blocks if box in selected)


def _composite_importance(
    boxes: list[Box],
    nodes: dict[int, StyleNode],
    content_scores: dict[Box, float],
    char_counts: dict[Box, int],
) -> dict[Box, float]:
    """Blend each element's presentation importance with that of its contents. More styles favour presentation."""
    subtree_chars = Counter()
    weighted_sums = Counter()
    composite_scores = {}
    for box in reversed(boxes):
        subtree_chars[box] += char_counts[box]
        weighted_sums[box] += char_counts[box] * content_scores.get(box, 0)
        if subtree_chars[box]:
            node = nodes[box.node]
            content_weight = _ATTENUATION**node.n_styles
            non_link_ratio = max(1 - box.link_chars / subtree_chars[box], 0)
            composite_scores[box] = (
                1 - content_weight
            ) * node.presentation * non_link_ratio + content_weight * weighted_sums[
                box
            ] / subtree_chars[
                box
            ]
            subtree_chars[box.parent] += subtree_chars[box]
            weighted_sums[box.parent] += subtree_chars[box] * composite_scores[box]
    return composite_scores


def _subtree_totals(boxes: list[Box], values: dict[Box, float]) -> Counter:
    """Sum ``values`` over each element and its descendants."""
    totals = Counter(values)
    for box in reversed(boxes):
        totals[box.parent] += totals[box]
    return totals


def _subtree_elements(boxes: list[Box], roots: set[Box]) -> list[Box]:
    """Return the roots and all their descendants."""
    subtree = {}
    for box in boxes:
        if box in roots or box.parent in subtree:
            subtree[box] = None
    return list(subtree)


def _remove_boilerplate(boxes: list[Box], char_counts: dict[Box, int]) -> list[Box]:
    """Leave out declared furniture, unless it merely wraps the page: its every title and article, and most text."""
    subtree_chars = _subtree_totals(boxes, char_counts)
    marker_counts = _subtree_totals(
        boxes, {box: 1 for box in boxes if box.has_title or box.is_article}
    )
    root = boxes[0]
    wrappers = {
        box
        for box in boxes
        if marker_counts[box] == marker_counts[root] > 0
        and 2 * subtree_chars[box] > subtree_chars[root]
    }
    boilerplate = set(
        _subtree_elements(boxes, {box for box in boxes if box.is_furniture} - wrappers)
    )
    return [box for box in boxes if box not in boilerplate]


def _find_article_elements(boxes: list[Box], weights: dict[Box, float]) -> set[Box]:
    """Return the innermost article element with most of the article content, falling back to the outermost ones.

    Content is measured by title count, or by text weight if no article has a title.
    """
    articles = [box for box in boxes if box.is_article]
    subtree_weights = _subtree_totals(
        boxes, {box: value for box, value in weights.items() if box.in_article}
    )
    title_counts = _subtree_totals(
        boxes, {box: 1 for box in boxes if box.has_title and box.in_article}
    )
    metric = title_counts if title_counts[None] else subtree_weights
    dominant_articles = [box for box in articles if 2 * metric[box] > metric[None]]
    return set(
        dominant_articles[-1:] or (box for box in articles if not box.parent.in_article)
    )


def _find_title_container(boxes: list[Box], weights: dict[Box, float]) -> Box:
    """Return the innermost element with all titles and most of the important text, or the body if there is no title."""
    subtree_weights = _subtree_totals(boxes, weights)
    title_counts = _subtree_totals(boxes, {box: 1 for box in weights if box.has_title})
    sibling_counts = Counter(
        (box.parent, box.label) for box in boxes if subtree_weights[box]
    )
    container = boxes[0]
    for box in boxes:
        has_main_content = (
            title_counts[box] == title_counts[None] > 0
            and 2 * subtree_weights[box] > subtree_weights[None]
        )
        if (
            box.parent is container
            and has_main_content
            and sibling_counts[container, box.label] == 1
        ):
            container = box
    return container
