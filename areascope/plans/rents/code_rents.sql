-- Each code's combined district names and mean rent.
-- uses: postal_district_rents
SELECT postal_code, string_agg(district, '//' ORDER BY district) AS combined_districts, avg(rent) AS rent
FROM postal_district_rents
GROUP BY postal_code
