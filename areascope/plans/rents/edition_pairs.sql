-- The accepted lines of all district-to-code files, after their rules.
-- uses: bridge_csv_scan, editions, file_rules
WITH RECURSIVE aligned AS (
    SELECT file_id, row_no, city, postal_code, district, 0 AS step
    FROM bridge_csv_scan JOIN editions USING (file_id) WHERE status = 'ok'
    UNION ALL
    SELECT a.file_id, row_no, city, postal_code,
           CASE WHEN find_regex IS NOT NULL THEN regexp_replace(district, find_regex, replacement, 'g')
                WHEN row_no BETWEEN first_row AND last_row THEN new_text
                ELSE district END,
           r.step
    FROM aligned a JOIN file_rules r ON r.file_id = a.file_id AND r.step = a.step + 1 AND applies_to = 'bridge'
)
SELECT file_id, postal_code, city, district FROM aligned QUALIFY step = max(step) OVER (PARTITION BY file_id)
