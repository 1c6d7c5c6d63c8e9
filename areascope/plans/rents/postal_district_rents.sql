-- Each delivered pair of district and code with the district's rent.
-- uses: aligned_pairs, district_rents
SELECT postal_code, city, district, rent FROM aligned_pairs JOIN district_rents USING (city, district)
