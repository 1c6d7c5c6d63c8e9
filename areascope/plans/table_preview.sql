-- The five venues with the lowest ids.
SELECT DISTINCT * EXCLUDE (postal_code, updated_at) FROM venues ORDER BY venue_id LIMIT 5
