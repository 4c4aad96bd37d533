"""DuckDB SQL reference queries for the corpus jobs."""

AUDIT_FILTERS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails_here,
           translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
           sum(if(NOT fails_here AND NOT is_gone, n, 0))::BIGINT AS kept,
           sum(if(fails_here AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(fails_here AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(fails_here AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""

GROUP_EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW same AS (PARTITION BY body)
"""
