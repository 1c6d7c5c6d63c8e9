-- Names that only one table has, with the closest name of the other.
WITH names AS (
    SELECT city, district, 'rent_reports' AS side, count(DISTINCT report_id) AS row_count FROM rent_reports GROUP BY ALL
    UNION ALL
    SELECT city, district, 'district_codes', count(*) FROM district_codes GROUP BY ALL
), spelt AS (
    SELECT *, regexp_extract_all(lower(trim(district, ' ')), '(?s).') AS letters
    FROM names WHERE city IS NOT NULL AND district IS NOT NULL
), lonely AS (
    FROM spelt QUALIFY count(*) OVER (PARTITION BY city, district) = 1
), compared AS (
    -- levenshtein counts bytes, so each pair's letters are first given one byte each.
    SELECT a.city, a.district, b.district AS suggestion, list_distinct(a.letters || b.letters) AS alphabet,
           levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
                       array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], '')) AS edits
    FROM lonely a JOIN spelt b ON a.city = b.city AND a.side != b.side
)
SELECT city, district, side AS only_in, row_count, suggestion, edits::INT AS edits
FROM lonely LEFT JOIN (FROM compared WHERE edits <= 2) USING (city, district)
QUALIFY row_number() OVER (PARTITION BY city, district ORDER BY edits, suggestion) = 1
