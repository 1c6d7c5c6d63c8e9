-- The register after upserting the scraped coordinates.
-- uses: postal_coordinates
SELECT n.*, CASE WHEN o.postal_code IS NULL THEN 'inserted'
                 WHEN n.city = o.city AND n.latitude = o.latitude AND n.longitude = o.longitude THEN 'unchanged'
                 ELSE 'updated' END AS outcome
FROM postal_coordinates n LEFT JOIN postal_areas o ON n.postal_code = o.postal_code
UNION ALL
SELECT *, 'kept' FROM postal_areas ANTI JOIN postal_coordinates USING (postal_code)
