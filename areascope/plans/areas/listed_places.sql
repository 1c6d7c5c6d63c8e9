-- Every place that a page lists properly.
-- uses: fold_row_pairs, rule_sequence
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_id) AS step
    FROM rule_sequence WHERE applies_to = 'place' AND file_id IS NULL AND find_regex IS NOT NULL
), rewritten AS (
    SELECT page_id, record_no, folded AS place, 0 AS step FROM fold_row_pairs WHERE header = 'Place'
    UNION ALL
    SELECT page_id, record_no, regexp_replace(place, find_regex, replacement, 'g'), r.step
    FROM rewritten w JOIN rules r ON r.step = w.step + 1
), records AS (
    SELECT page_id, record_no, split_part(folded, ' ', 1) AS code, regexp_extract_all(place, '[^ /]+') AS words
    FROM rewritten JOIN fold_row_pairs USING (page_id, record_no)
    WHERE step = (SELECT count(*) FROM rules) AND header = 'Code'
)
SELECT try_cast(code AS BIGINT) AS postal_code, array_to_string(words[:-3], ' ') AS city,
       try_cast(words[-2] AS DOUBLE) AS latitude, try_cast(words[-1] AS DOUBLE) AS longitude,
       fetched_at, page_id, record_no
FROM records JOIN (SELECT DISTINCT page_id, fetched_at FROM postal_pages) USING (page_id)
WHERE regexp_full_match(code, '[0-9]{1,18}') AND len(words) > 2
  AND regexp_full_match(words[-2], '-?[0-9]+(\.[0-9]+)?') AND abs(latitude) <= 90
  AND regexp_full_match(words[-1], '-?[0-9]+(\.[0-9]+)?') AND abs(longitude) <= 180
