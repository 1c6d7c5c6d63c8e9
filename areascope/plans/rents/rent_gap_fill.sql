-- Each area's reported rent, or else an estimate from the reported areas nearby.
-- uses: area_mean_rent, area_distances
WITH estimates AS (
    SELECT d.postal_code, weighted_avg(rent, 1 / pow(greatest(distance_m, 1), 2)) AS estimate, count(*) AS donors
    FROM area_distances d JOIN area_mean_rent r ON r.postal_code = d.other_code
    WHERE d.postal_code NOT IN (SELECT postal_code FROM area_mean_rent)
    GROUP BY d.postal_code
)
SELECT postal_code, coalesce(r.rent, estimate) AS rent,
       CASE WHEN r.rent IS NOT NULL THEN 'reported' WHEN donors > 0 THEN 'estimated' ELSE 'unknown' END AS origin,
       coalesce(donors, 0) AS donor_count
FROM postal_areas LEFT JOIN area_mean_rent r USING (postal_code) LEFT JOIN estimates USING (postal_code)
