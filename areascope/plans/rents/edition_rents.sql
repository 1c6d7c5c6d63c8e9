-- The mean rent of each district of each rent file, rounded half to even in whole numbers.
-- uses: rent_csv_scan, editions, file_rules
WITH RECURSIVE merged AS (
    SELECT file_id, row_no, city, rent, district AS name, 0 AS step
    FROM rent_csv_scan JOIN editions USING (file_id) WHERE status = 'ok'
    UNION ALL
    SELECT m.file_id, row_no, city, rent, regexp_replace(name, find_regex, replacement, 'g'), r.step
    FROM merged m JOIN file_rules r ON r.file_id = m.file_id AND r.step = m.step + 1 AND applies_to = 'rent_before'
), sums AS (
    SELECT file_id, city, name AS group_name, sum(round(rent * 1e9)::HUGEINT) AS total, count(rent) * 10000000 AS cent
    FROM (FROM merged QUALIFY step = max(step) OVER (PARTITION BY file_id))
    GROUP BY ALL
), renamed AS (
    SELECT file_id, group_name, city, group_name AS district,
           sign(total) * (cents + (2 * (abs(total) % cent) + cents % 2 > cent)::INT) / 100 AS rent, 0 AS step
    FROM (SELECT *, abs(total) // cent AS cents FROM sums)
    UNION ALL
    SELECT m.file_id, group_name, city, regexp_replace(district, find_regex, replacement, 'g'), rent, r.step
    FROM renamed m JOIN file_rules r ON r.file_id = m.file_id AND r.step = m.step + 1 AND applies_to = 'rent_after'
)
SELECT * EXCLUDE (step) FROM renamed QUALIFY step = max(step) OVER (PARTITION BY file_id)
