"""DuckDB reference SQL that tests use to check the exactly reproducible parts of two corpus queries."""

# Each document's size, plus its source's size and target in the standard mix. Each recursive step
# redistributes the budget left over by the sources that reached their cap at the previous rate.
SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [1, 5, 2][1 + row_number() OVER (ORDER BY source NULLS LAST) % 3] AS weight
    FROM sized
    GROUP BY source
), rates(rate) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT sum(1.5 * source_size - if(is_full, 2 * source_size, 0))::DOUBLE / sum(if(is_full, 0, weight))
    FROM (SELECT *, weight * (SELECT rate FROM rates) >= 2 * source_size AS is_full FROM sources)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(rate) FROM rates), 2 * source_size) AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Each document's token counts and unigram score with add-one smoothing. A space is the end-of-text token.
UNIGRAM_SCORES_SQL = r"""
WITH folded AS (
    SELECT *, xor(4294967295, list_reduce(
               [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(range(8), lambda c, _: xor(c >> 1, c % 2 * 3988292384), xor(crc, byte)),
               4294967295
           )) % 7 = 2 AS held_out  -- CRC-32, bit by bit
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       fsum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
