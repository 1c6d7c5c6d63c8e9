-- The items of every usable response.
-- uses: response_items
SELECT response_id, item_no, postal_code, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       venue, venue_latitude, venue_longitude, category
FROM response_items
