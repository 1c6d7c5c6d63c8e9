-- Each listed district's reported rent beside the mean over its code's districts.
-- uses: counted_reports
SELECT row_no, postal_code, city, district, rent AS rent_x, avg(rent) OVER (PARTITION BY postal_code) AS rent_y
FROM district_codes
JOIN (SELECT city, district, avg(rent) AS rent FROM counted_reports GROUP BY ALL) USING (city, district)
WHERE postal_code IS NOT NULL
