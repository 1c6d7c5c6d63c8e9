-- The distinct complete rows of the district list.
SELECT DISTINCT city, district, postal_code
FROM district_codes
WHERE city IS NOT NULL AND district IS NOT NULL AND postal_code IS NOT NULL
