"""Recurring line detection with a fixed-depth log-template tree (based on Drain; He et al., 2017).

Tokens containing a digit are masked as variable fields up front. The tree then routes each line to a
leaf by its token count and leading tokens. Within the leaf, the line's cluster *leader* is the first
similar line, possibly itself, and lines with the same leader form a template. Any position where a
line differs from its leader also becomes a variable field.

Lines are ordered by hash, so templates are independent of row order and of how a leaf is partitioned
across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tapwatch.functions.expressions import with_columns, aliased_columns
from tapwatch.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    numbers,
    temp_column_name,
    ranges,
    slice_by_bytes,
)
from tapwatch.llm.minhash import MinHash
from tapwatch.llm.tiles import TILE_KEYS, tile_buckets
from tapwatch.llm.words import WORD_PATTERN, hash_sequences, hash_words
from tapwatch.operators.relational import null_safe_join
from tapwatch.session import stage, stage_result

WILDCARD = "<*>"
_TOKENS_PER_ROW = 1_000
_COMPARISONS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class TemplateTree:
    """Settings for clustering lines into templates and deciding which templates are recurring.

    Two lines in a leaf are similar if ``similarity_percent`` of their non-leading tokens match.
    Lines of at most ``short_tokens`` tokens often recur by chance, so they need a higher document
    frequency. Lines of more than ``long_tokens`` tokens do not, so their threshold is lower.
    ``block_tokens`` only controls how much of a leaf a single task holds.
    """

    leading_tokens: int = 2
    similarity_percent: int = 50
    min_documents: int = 3
    short_tokens: int = 3
    min_documents_if_short: int = 20
    long_tokens: int = 50
    min_documents_if_long: int = 2
    block_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if self.leading_tokens < 1 or not 0 < self.similarity_percent <= 100:
            raise ValueError(
                "a tree needs a leading token, and a similarity above 0 and up to 100 percent"
            )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_one: bool = False,
    near_copies: MinHash | None = None,
) -> DataFrame:
    """Remove lines whose template recurs across documents from ``text``, and list them in ``dropped``.

    Each ``dropped`` entry has the zero-based ``line_no``, the ``template`` and its ``n_documents``. Text
    is split on line feeds, and retained lines are unchanged. With ``keep_one``, one text per template
    keeps its lines, so no content is removed from the corpus entirely. With ``near_copies``, two near
    duplicates keep the lines that only they share, so document deduplication can still match them.

    Identical texts count as one document and get the same result; duplicate texts and rows are left to
    document deduplication. Blank lines are always kept, null text stays null, and text with every line
    removed becomes empty. Long text is never truncated, and empty input gives empty output. Other
    columns pass through, including nulls; an existing ``dropped`` column is overwritten.
    """
    text = col("text").cast("string")
    digest = unhex(md5(text))
    texts = docs.select(digest.alias("doc"), text.alias("text"))
    recurring = stage_result(
        docs.sparkSession,
        lambda: _find_recurring_lines(texts, tree, keep_one, near_copies),
    )

    key_col = temp_column_name()
    drops_col = temp_column_name()
    lines_col = temp_column_name()
    joined = docs.join(
        recurring.toDF(key_col, drops_col), digest == col(key_col), "left"
    )
    drops, lines = col(drops_col), col(lines_col)
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), drops["line_no"]
    )

    def build_dropped_entry(drop: Column) -> Column:
        template = _build_template(lines[drop["line_no"]], drop["fields"])
        return struct(
            *aliased_columns(
                line_no=drop["line_no"],
                template=template,
                n_documents=drop["n_documents"],
            )
        )

    output_columns = {
        "text": when(drops.isNull(), text).otherwise(
            array_join(transform(retained_indices, lambda n: lines[n]), "\n")
        ),
        "dropped": coalesce(transform(drops, build_dropped_entry), array()),
    }
    with_lines = joined.withColumn(
        lines_col, when(drops.isNotNull(), split(text, "\n"))
    )
    return with_lines.withColumns(output_columns).drop(key_col, drops_col, lines_col)


def _build_template(line: Column, fields: Column) -> Column:
    def mask_token(token: Column, position: Column) -> Column:
        return when(
            token.rlike("[0-9]") | array_contains(fields, position), WILDCARD
        ).otherwise(token)

    return array_join(
        transform(regexp_extract_all(line, lit(WORD_PATTERN), 0), mask_token), " "
    )


def _find_recurring_lines(
    texts: DataFrame, tree: TemplateTree, keep_one: bool, near_copies: MinHash | None
) -> DataFrame:
    """Return the lines to drop for each distinct text that has any."""
    schema = "doc binary, line_no int, leaf long, id long, size int, tokens binary"
    lines = stage(map_batches(texts, partial(_tokenize_lines, tree), schema))
    assignments = _assign_cluster_leaders(
        lines.filter("tokens IS NOT NULL").drop("doc", "line_no"), tree
    )

    with_leaders = null_safe_join(
        lines.select("doc", "line_no", "id", "size"),
        assignments.drop("fields"),
        ["id"],
        "left",
    )
    occurrences = with_leaders.selectExpr(
        "doc", "line_no", "size", "coalesce(leader, id) AS leader"
    )
    min_documents_expr = (
        f"CASE WHEN size <= {tree.short_tokens} THEN {tree.min_documents_if_short} "
        f"WHEN size > {tree.long_tokens} THEN {tree.min_documents_if_long} ELSE {tree.min_documents} END"
    )
    variable_fields = assignments.selectExpr("leader", "explode(fields) AS field")
    templates = stage(
        occurrences.groupBy("leader", "size")
        .agg(
            *aliased_columns(
                n_documents="count(DISTINCT doc)", keeper="min(xxhash64(doc))"
            )
        )
        .filter(f"n_documents >= {min_documents_expr}")
        .join(
            variable_fields.groupBy("leader").agg(
                *aliased_columns(fields="collect_set(field)")
            ),
            "leader",
            "left",
        )
    )
    lines_to_drop = null_safe_join(occurrences, templates.drop("size"), ["leader"])
    if keep_one:
        lines_to_drop = lines_to_drop.filter("xxhash64(doc) != keeper")
    if near_copies:
        lines_to_drop = _exclude_near_duplicate_templates(
            stage(lines_to_drop), texts, near_copies
        )
    return lines_to_drop.groupBy("doc").agg(
        *aliased_columns(
            drops="sort_array(collect_set(struct(line_no, n_documents, fields)))"
        )
    )


def _exclude_near_duplicate_templates(
    lines_to_drop: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Exclude templates shared by exactly two texts that are near duplicates after removing more frequent lines."""
    with_doc_hash = with_columns(lines_to_drop, own="xxhash64(doc)")
    pair_templates = with_doc_hash.filter("n_documents = 2 AND own != keeper").select(
        "leader", "own", "keeper"
    )
    pair_members = stage(
        with_columns(
            pair_templates.drop("leader").distinct(),
            member="explode(array(own, keeper))",
        )
    )
    frequent_lines = (
        with_doc_hash.filter("n_documents != 2")
        .groupBy(*aliased_columns(member="own"))
        .agg(*aliased_columns(lost="collect_set(line_no)"))
    )
    member_texts = texts.selectExpr("xxhash64(doc) AS member", "text").join(
        pair_members, "member", "left_semi"
    )
    with_lines = with_columns(
        member_texts.distinct().join(frequent_lines, "member", "left"),
        lines=r"split(text, '\n')",
    )
    retained_text_expr = "array_join(filter(lines, (line, n) -> NOT array_contains(lost, n) <=> true), ' ')"
    words_expr = f"regexp_extract_all(translate({retained_text_expr}, '{ascii_uppercase}', '{ascii_lowercase}'), r'{WORD_PATTERN}', 0)"
    shingle_size = settings.shingle_words
    shingles_expr = f"transform(sequence(1, greatest(size(words) - {shingle_size - 1}, 1)), n -> xxhash64(slice(words, n, {shingle_size})))"
    member_shingles = with_columns(with_lines, words=words_expr).selectExpr(
        "member", f"array_distinct({shingles_expr}) AS shingles"
    )
    pairs = (
        pair_members.join(member_shingles, "member")
        .groupBy("own", "keeper")
        .agg(*aliased_columns(sets="collect_list(shingles)"))
    )
    sizes = (
        expr(f"bigint(size({set_expr}))")
        for set_expr in ("array_intersect(sets[0], sets[1])", "sets[0]", "sets[1]")
    )
    retained_templates = pair_templates.join(
        pairs.filter(settings.are_similar(*sizes)), ["own", "keeper"], "left_semi"
    )
    return lines_to_drop.join(
        retained_templates.select("leader"), "leader", "left_anti"
    )


def _assign_cluster_leaders(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``leader`` of each non-leader line, and the ``fields`` where the two differ.

    An oversized leaf is range-partitioned by hash, and each block is compared with the first. This
    resolves every line with a match in the first block, and therefore all lines of any frequent template.
    """
    lines = with_columns(lines, weight=f"size + {_TOKENS_PER_ROW}")
    block_counts = lines.groupBy("leaf").agg(
        *aliased_columns(blocks=f"ceil(sum(weight) / {tree.block_tokens})")
    )
    oversized_leaves = stage(block_counts.filter("blocks > 1"))

    def match_tiles(tiles: DataFrame) -> DataFrame:
        rows = tiles.select(*TILE_KEYS, "size", "id", "tokens", "may_lead")
        schema = "id long, leader long, fields array<int>"
        return map_groups(
            rows,
            [*TILE_KEYS, "size"],
            partial(_match_similar_lines, tree),
            schema,
            ["id"],
        )

    if oversized_leaves.isEmpty():
        return stage(
            match_tiles(
                with_columns(lines, bucket="leaf", low="0", high="0", may_lead="true")
            )
        )
    block_expr = "least(floor((id / pow(2, 64) + 0.5) * blocks), blocks - 1)"
    oversized_leaf_lines = with_columns(
        null_safe_join(lines, oversized_leaves, ["leaf"]).distinct(), block=block_expr
    )
    with_blocks = oversized_leaf_lines.unionByName(
        with_columns(
            null_safe_join(lines, oversized_leaves, ["leaf"], "left_anti"),
            blocks="1L",
            block="0L",
        )
    )
    tiles = with_columns(
        with_blocks,
        high="explode(IF(block = 0, sequence(0L, blocks - 1), array(block)))",
    )
    initial_matches = stage(
        match_tiles(
            with_columns(tiles, bucket="leaf", low="0", may_lead="block = 0")
        ).distinct()
    )
    unresolved = initial_matches.filter("leader IS NULL").selectExpr(
        "id", "false AS settled"
    )
    if unresolved.isEmpty():
        return initial_matches
    segments = _segment_tiles(
        oversized_leaf_lines.join(unresolved, "id", "left").fillna(True, "settled"),
        tree,
    )
    segment_matches = match_tiles(
        with_columns(
            null_safe_join(
                segments, oversized_leaf_lines.select("id", "size", "tokens"), ["id"]
            ),
            may_lead="true",
        )
    )
    best_matches = (
        initial_matches.filter("leader IS NOT NULL")
        .union(segment_matches)
        .groupBy("id")
        .agg(*aliased_columns(first="min(struct(leader, fields))"))
    )
    return stage(best_matches.select("id", "first.*"))


def _segment_tiles(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build tiles covering all similar pairs: lines that differ in d tokens must match on one of d + 1 segments."""
    prefix_length = tree.leading_tokens
    with_segment_counts = with_columns(
        lines.filter(f"size > {prefix_length}"),
        parts=f"(size - {prefix_length}) * {100 - tree.similarity_percent}L DIV 100 + 1",
    )
    start, end = (
        f"int({prefix_length} + {part} * (size - {prefix_length}) DIV parts)"
        for part in ("part", "(part + 1)")
    )
    bucket_expr = f"xxhash64(leaf, part, substring(tokens, 2 * {start} + 1, 2 * ({end} - {start})))"
    segments = with_columns(
        with_segment_counts,
        bucket=f"explode(transform(sequence(0, parts - 1), part -> {bucket_expr}))",
    )
    return tile_buckets(
        stage(segments.select("bucket", "id", "weight", "settled")), tree.block_tokens
    )


def _tokenize_lines(tree: TemplateTree, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit a row per non-blank line. ``tokens`` (16-bit hashes) is set only on a line's first occurrence in the batch."""
    seen = set()
    for chunk in slice_by_bytes(batch["text"]):
        words = hash_words(batch["text"][chunk])
        line_starts = np.flatnonzero(words.data == ord("\n")) + 1
        first_words = np.searchsorted(words.starts, line_starts)
        non_blank = np.flatnonzero(np.diff(first_words))
        offsets = first_words[non_blank]
        sizes = np.diff(first_words)[non_blank]
        rows = np.searchsorted(words.text_starts, line_starts[non_blank], "right") - 1

        is_field = np.zeros(len(words.starts), bool)
        digits = np.flatnonzero((words.data >= ord("0")) & (words.data <= ord("9")))
        is_field[np.searchsorted(words.starts, digits, "right") - 1] = True
        # Skip masking if every token contains a digit, as no constant part would be left to form a template.
        is_field &= ~np.repeat(np.logical_and.reduceat(is_field, offsets), sizes)
        tokens = np.where(is_field, np.uint64(0), words.hashes)

        prefix_lengths = np.minimum(sizes, tree.leading_tokens)
        leaves = hash_sequences(
            tokens[ranges(offsets, prefix_lengths)], prefix_lengths
        ) + sizes.astype(np.uint64)
        ids = hash_sequences(tokens, sizes).view(np.int64)
        packed = tokens.astype(np.uint16).tobytes()
        line_tokens = []
        for line_id, offset, size in zip(
            ids.tolist(), offsets.tolist(), sizes.tolist()
        ):
            line_tokens.append(
                None if line_id in seen else packed[2 * offset : 2 * (offset + size)]
            )
            seen.add(line_id)
        yield {
            "doc": batch["doc"][chunk].take(rows),
            "line_no": non_blank
            - np.searchsorted(line_starts, words.text_starts)[rows],
            "leaf": leaves.view(np.int64),
            "id": ids,
            "size": sizes,
            "tokens": line_tokens,
        }


def _match_similar_lines(
    tree: TemplateTree, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    """Find each line's first similar line per tile. Emit a null leader if it is ineligible; otherwise omit self-matches."""
    all_ids, sizes, may_lead = numbers(batch, "id", "size", "may_lead")
    packed = batch["tokens"].to_pylist()
    matches = {"id": [], "leader": [], "fields": []}
    needs_matching = (all_ids[bounds[:-1]] != all_ids[bounds[1:] - 1]) | ~may_lead[
        bounds[:-1]
    ]
    for start, end in zip(
        bounds[:-1][needs_matching].tolist(), bounds[1:][needs_matching].tolist()
    ):
        # Deduplicate by id, since a line is emitted once by every batch that contains it.
        rows = list(dict(zip(all_ids[start:end].tolist(), range(start, end))).values())
        ids, size = all_ids[rows], int(sizes[start])
        tokens = np.frombuffer(
            b"".join([packed[row] for row in rows]), np.uint16
        ).reshape(-1, size)
        max_mismatches = (
            (size - tree.leading_tokens) * (100 - tree.similarity_percent) // 100
        )
        step = max(_COMPARISONS_PER_BATCH // tokens.size, 1)
        for offset in range(0, len(ids), step):
            mismatches = tokens[offset : offset + step, None] != tokens[: offset + step]
            leaders = (mismatches.sum(axis=2) <= max_mismatches).argmax(axis=1)
            has_leader = may_lead[rows][leaders]
            for row in np.flatnonzero(
                (ids[leaders] != ids[offset : offset + step]) | ~has_leader
            ):
                matches["id"].append(ids[offset + row])
                matches["leader"].append(ids[leaders[row]] if has_leader[row] else None)
                matches["fields"].append(
                    np.flatnonzero(mismatches[row, leaders[row]]).tolist()
                )
    yield matches
