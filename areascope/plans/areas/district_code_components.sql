-- The lowest code that each code reaches through shared districts, and the size of that region.
-- uses: stored_pairs
WITH RECURSIVE links AS (
    SELECT DISTINCT a.postal_code AS src, b.postal_code AS dst
    FROM stored_pairs a JOIN stored_pairs b USING (city, district)
), reached AS (
    SELECT src AS postal_code, src AS origin FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = postal_code
), regions AS (
    SELECT postal_code, min(origin) AS region_code FROM reached GROUP BY postal_code
), sizes AS (
    SELECT region_code, count(DISTINCT postal_code) AS code_count, count(DISTINCT (city, district)) AS district_count
    FROM regions JOIN stored_pairs USING (postal_code) GROUP BY region_code
)
SELECT postal_code, region_code, code_count, district_count FROM regions JOIN sizes USING (region_code)
