-- The items of all usable responses.
-- uses: checked_responses
SELECT response_id, (item_no - 1)::INT AS item_no, postal_code, fetched_at, latitude, longitude,
       item ->> '$.venue.id' AS service_id,
       item ->> '$.venue.name' AS venue,
       try_cast(item ->> '$.venue.location.lat' AS DOUBLE) AS venue_latitude,
       try_cast(item ->> '$.venue.location.lng' AS DOUBLE) AS venue_longitude,
       item ->> '$.venue.categories[0].name' AS category
FROM checked_responses, unnest(items) WITH ORDINALITY AS t(item, item_no)
