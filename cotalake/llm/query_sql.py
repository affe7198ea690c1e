"""DuckDB reference queries for the results, or result columns, that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, 'ok' AS status
FROM referring
"""

# Sources reach their caps in size-to-weight order, so each recursive step allocates one source.
SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
), queue AS (
    SELECT *, row_number() OVER (ORDER BY source_size / weight) AS turn FROM sources
), settled(turn, target, words_left, weight_left) AS (
    SELECT 0::BIGINT, 0::DOUBLE, sum(source_size)::DOUBLE, sum(weight)::DOUBLE FROM sources
    UNION ALL
    SELECT queue.turn, least(3 * source_size, words_left * weight / weight_left),
           words_left - least(3 * source_size, words_left * weight / weight_left),
           weight_left - weight
    FROM settled JOIN queue ON queue.turn = settled.turn + 1
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN queue ON sizes.source IS NOT DISTINCT FROM queue.source JOIN settled USING (turn)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
