-- Each document's log10 probability under add-one unigrams. The empty string is the end token.
-- The caller supplies `folds` (doc_id, held_out), since DuckDB has no CRC-32.
-- Uses: document_words
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, '')) AS token
    FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
