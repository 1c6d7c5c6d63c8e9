-- How far each delivered code gets in the study.
-- uses: postal_coordinates, aligned_pairs, district_rents, area_rent_profile, current_responses
WITH codes AS (
    SELECT postal_code FROM postal_coordinates
    UNION SELECT postal_code FROM aligned_pairs
    UNION SELECT postal_code FROM current_responses
), matched AS (
    FROM aligned_pairs SEMI JOIN district_rents USING (city, district)
)
SELECT postal_code, city,
       (SELECT count(*) FROM aligned_pairs p WHERE p.postal_code = codes.postal_code) AS district_rows,
       (SELECT count(*) FROM matched p WHERE p.postal_code = codes.postal_code) AS matched_rows,
       coalesce(item_count, 0) AS venue_count,
       CASE WHEN postal_code IN (SELECT postal_code FROM area_rent_profile)
            THEN CASE WHEN item_count > 0 THEN 'segmented' ELSE 'no_venues' END
            WHEN city IS NULL THEN 'no_coordinates'
            WHEN postal_code IN (SELECT postal_code FROM aligned_pairs) THEN 'no_rent_file_match'
            ELSE 'no_district' END AS outcome
FROM codes LEFT JOIN postal_coordinates USING (postal_code) LEFT JOIN current_responses USING (postal_code)
