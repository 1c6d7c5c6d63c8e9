-- Every stored or delivered pair of district and code, with what the delivery does to it.
-- uses: stored_pairs, bridge_csv_scan, newest_files
WITH delivered AS (
    SELECT DISTINCT city, district, postal_code
    FROM bridge_csv_scan JOIN newest_files USING (file_id) WHERE status = 'ok'
), only_stored AS (
    FROM stored_pairs EXCEPT FROM delivered
)
SELECT *, 'added' AS outcome FROM (FROM delivered EXCEPT FROM stored_pairs)
UNION ALL SELECT *, 'confirmed' FROM (FROM delivered INTERSECT FROM stored_pairs)
UNION ALL SELECT *, 'removed' FROM only_stored SEMI JOIN delivered USING (city, district)
UNION ALL SELECT *, 'kept' FROM only_stored ANTI JOIN delivered USING (city, district)
