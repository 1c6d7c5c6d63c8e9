-- Each area's most similar area in its city among those at least a tenth cheaper.
-- uses: mix_distances, area_mean_rent, current_responses
WITH areas AS (
    SELECT postal_code, city, rent
    FROM postal_areas JOIN area_mean_rent USING (postal_code) JOIN current_responses USING (postal_code)
    WHERE city IS NOT NULL AND item_count > 0
), cheaper AS (
    SELECT d.*, b.rent AS other_rent
    FROM mix_distances d JOIN areas a ON a.postal_code = d.postal_code JOIN areas b ON b.postal_code = d.other_code
    WHERE a.city = b.city AND b.rent <= 0.9 * a.rent + 1e-9
)
SELECT postal_code, rent, other_code, other_rent, mix_distance
FROM areas LEFT JOIN cheaper USING (postal_code)
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY round(mix_distance, 9), other_code) = 1
