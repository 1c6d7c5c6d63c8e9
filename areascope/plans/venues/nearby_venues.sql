-- The items of each code's newest usable response.
-- uses: response_items, current_responses
SELECT postal_code, item_no, latitude, longitude, venue, venue_latitude, venue_longitude, category
FROM response_items SEMI JOIN current_responses USING (response_id)
