-- The 50 best documents for every benchmark item by BM25 in integers, from a join on all shared terms.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
           )) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM postings
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * documents // length))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
