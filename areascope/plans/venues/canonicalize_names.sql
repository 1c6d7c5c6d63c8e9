-- The catalogue after the venue rules.
-- uses: rule_sequence
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_id) AS step
    FROM rule_sequence WHERE applies_to = 'venue' AND file_id IS NULL AND find_regex IS NOT NULL
), rewritten AS (
    SELECT text AS before, text AS after, 0 AS step
    FROM (SELECT venue AS text FROM venues UNION SELECT category FROM venues)
    UNION ALL
    SELECT before, regexp_replace(after, find_regex, replacement, 'g'), r.step
    FROM rewritten w JOIN rules r ON r.step = w.step + 1
), done AS (
    FROM rewritten WHERE step = (SELECT count(*) FROM rules)
)
SELECT DISTINCT venue_id, n.after AS venue, c.after AS category, postal_code,
       n.after IS DISTINCT FROM v.venue OR c.after IS DISTINCT FROM v.category AS changed
FROM venues v LEFT JOIN done n ON n.before = v.venue LEFT JOIN done c ON c.before = v.category
