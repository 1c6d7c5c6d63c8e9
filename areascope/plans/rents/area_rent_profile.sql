-- The codes that have both coordinates and districts.
-- uses: postal_coordinates, code_rents
SELECT postal_code, city, combined_districts, rent, latitude, longitude
FROM postal_coordinates JOIN code_rents USING (postal_code)
