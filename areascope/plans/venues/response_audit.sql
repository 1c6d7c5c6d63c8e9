-- The status of every response and the flaws of its items.
-- uses: checked_responses, response_items
WITH flaws AS (
    SELECT r.response_id, count(item_no)::INT AS item_count, item_count >= 100 AS capped,
           (count(item_no) - count(venue))::INT AS unnamed, (count(item_no) - count(category))::INT AS uncategorised,
           count(*) FILTER (
               CASE WHEN abs(r.latitude) <= 90 AND abs(r.longitude) <= 180
                     AND abs(venue_latitude) <= 90 AND abs(venue_longitude) <= 180
               THEN 2 * 6371008.8 * asin(least(1, sqrt(
                        pow(sin(radians(venue_latitude - r.latitude) / 2), 2)
                        + cos(radians(r.latitude)) * cos(radians(venue_latitude))
                          * pow(sin(radians(venue_longitude - r.longitude) / 2), 2)))) > 500 END
           )::INT AS too_far
    FROM checked_responses r LEFT JOIN response_items USING (response_id)
    WHERE status = 'usable'
    GROUP BY r.response_id
)
SELECT response_id, postal_code, status, item_count, capped, unnamed, uncategorised, too_far
FROM checked_responses LEFT JOIN flaws USING (response_id)
