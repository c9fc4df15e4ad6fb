"""DuckDB reference queries used to test the parts of the corpus queries expressible in SQL."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 100
               THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""

# Covers every document likelihood column except the interpolated score.
UNIGRAM_LIKELIHOODS = r"""
WITH RECURSIVE checksums(doc_id, bit, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bit + 1, xor(crc >> 1,
        3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> (bit % 8)) & 1))
    FROM checksums WHERE bit < 8 * length(doc_id::VARCHAR)),
folds AS (
    SELECT doc_id, xor(arg_max(crc, bit), 4294967295) % 7 = 2 AS held_out
    FROM checksums GROUP BY doc_id),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""

DOCUMENTS_QUOTING_AN_ITEM = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g') AS words FROM documents),
items AS (SELECT trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS words FROM benchmark)
SELECT doc_id FROM texts
SEMI JOIN items ON contains(replace(texts.words, 'ß', 'ss'), replace(items.words, 'ß', 'ss'))"""
