"""Reference implementations of selected corpus queries in DuckDB SQL. Not designed to scale."""

RANKED_SEARCH_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf)::BIGINT AS total FROM postings
), weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT docs FROM corpus) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), impacts AS (
    SELECT doc_id, term, 1000000000 * tf // (1000 * tf
        + 12 * (75 + 25 * n * (SELECT docs FROM corpus) // (SELECT total FROM corpus))) AS impact
    FROM postings
), scores AS (
    SELECT item_id, impacts.doc_id, sum(w * impact)::BIGINT AS score
    FROM terms JOIN weights USING (term) JOIN impacts USING (term)
    WHERE terms.doc_id IS NULL GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id,
    score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
