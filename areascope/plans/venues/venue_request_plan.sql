-- The areas that need a search, and why.
-- uses: located_areas, current_responses
SELECT postal_code,
       CASE WHEN postal_code NOT IN (SELECT postal_code FROM venue_responses) THEN 'never'
            WHEN response_id IS NULL THEN 'failed'
            ELSE 'stale' END AS reason,
       printf('ll=%.6f,%.6f&radius=500&limit=100', latitude, longitude) AS request
FROM located_areas LEFT JOIN current_responses USING (postal_code)
WHERE response_id IS NULL
   OR (SELECT epoch_us(max(fetched_at)) FROM venue_responses) - epoch_us(fetched_at) > 180 * 86400000000
