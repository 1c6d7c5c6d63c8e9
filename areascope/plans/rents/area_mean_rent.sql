-- Each code's mean of its districts' reported rents.
-- uses: district_vs_area_rent
SELECT postal_code, count(*) AS district_rows, avg(rent_x) AS rent FROM district_vs_area_rent GROUP BY postal_code
