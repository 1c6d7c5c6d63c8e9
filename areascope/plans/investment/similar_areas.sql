-- Each area's five most similar areas in its city.
-- uses: mix_distances
SELECT d.postal_code,
       row_number() OVER (PARTITION BY d.postal_code ORDER BY round(mix_distance, 9), other_code)::INT AS rank_no,
       other_code, mix_distance
FROM mix_distances d
JOIN postal_areas a ON a.postal_code = d.postal_code
JOIN postal_areas b ON b.postal_code = d.other_code AND b.city = a.city
QUALIFY rank_no <= 5
