-- The postal areas with a valid centre.
SELECT * FROM postal_areas WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
