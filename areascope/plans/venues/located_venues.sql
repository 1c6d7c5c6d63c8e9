-- Each venue with a valid point, once.
SELECT DISTINCT venue_id, venue, category, venue_latitude AS latitude, venue_longitude AS longitude
FROM venues
WHERE abs(venue_latitude) <= 90 AND abs(venue_longitude) <= 180
