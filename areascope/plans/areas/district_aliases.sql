-- Each source's district names with their row counts, renamed rule by rule.
-- uses: editions, rent_csv_scan, bridge_csv_scan
WITH RECURSIVE names AS (
    SELECT source, city, district, count(*) AS row_count
    FROM (SELECT 'rent' AS source, city, district FROM rent_csv_scan JOIN editions USING (file_id) WHERE status = 'ok'
          UNION ALL
          SELECT 'bridge', city, district FROM bridge_csv_scan JOIN editions USING (file_id) WHERE status = 'ok'
          UNION ALL
          SELECT 'rent_reports', city, district FROM (SELECT DISTINCT report_id, city, district FROM rent_reports)
          UNION ALL
          SELECT 'district_codes', city, district FROM district_codes)
    WHERE city IS NOT NULL AND district IS NOT NULL
    GROUP BY ALL
), renames AS (
    SELECT c.city, find_regex, new_text, row_number() OVER (PARTITION BY c.city ORDER BY rule_id) AS step
    FROM name_rules r LEFT JOIN editions e USING (file_id)
    JOIN (SELECT DISTINCT city FROM names) c ON r.file_id IS NULL OR e.city = c.city
    WHERE applies_to IN ('rent_before', 'rent_after', 'bridge')
      AND regexp_full_match(find_regex, '[^\\^$.|?*+()\[\]{}]+')
), renamed AS (
    SELECT *, district AS canonical, 0 AS step FROM names
    UNION ALL
    SELECT source, n.city, district, row_count, if(canonical = find_regex, new_text, canonical), r.step
    FROM renamed n JOIN renames r ON r.city = n.city AND r.step = n.step + 1
)
SELECT * EXCLUDE (step) FROM renamed QUALIFY step = max(step) OVER (PARTITION BY city)
