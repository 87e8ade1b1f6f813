"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered
), repeats AS (
    SELECT doc_id, place, word,
           len(passage) = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT item_id, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM items, generate_series(1, len(words) - width + 1) AS places(place)
), texts AS (
    SELECT doc_id, array_to_string(regexp_extract_all(lower(text), '[\pL\pM\pN]+'), ' ') AS words FROM documents
), counted AS (
    SELECT doc_id, item_id, count(*) AS item_shingles,
           count(*) FILTER (contains(' ' || words || ' ', ' ' || phrase || ' ')) AS shared_shingles
    FROM texts, shingles GROUP BY ALL
)
SELECT doc_id, item_id, shared_shingles / item_shingles AS containment, shared_shingles, item_shingles
FROM counted WHERE 5 * shared_shingles >= 4 * item_shingles
"""

EXACT_TOP_K = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM quantised q, quantised c WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
