-- Each code's city and point on the newest page that lists it properly.
-- uses: listed_places
SELECT postal_code, city, latitude, longitude
FROM listed_places
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY fetched_at DESC, page_id DESC, record_no) = 1
