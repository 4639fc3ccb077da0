"""DuckDB SQL for text and embedding deduplication. Both queries compare all pairs, so only suit small tables."""

# Connected components. Expects ``links(one, other)`` to hold edges in both directions and a self-loop per node.
_COMPONENTS_CTE = """reach(node, reached) AS (
    SELECT one, other FROM links
    UNION
    SELECT node, other FROM reach JOIN links ON reached = one
), components AS (SELECT node, min(reached) AS component FROM reach GROUP BY node)"""

TEXT_DUPLICATES_SQL = rf"""WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN components ON node = doc_id
"""

EMBEDDING_DUPLICATES_SQL = f"""WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id AND other != vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""
