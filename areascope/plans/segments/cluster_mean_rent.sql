-- Each cluster's mean rent over district rows.
-- uses: kmeans_assign, postal_district_rents
SELECT cluster, count(rent) AS rent_rows, avg(rent) AS mean_rent
FROM postal_district_rents JOIN kmeans_assign USING (postal_code)
GROUP BY cluster
