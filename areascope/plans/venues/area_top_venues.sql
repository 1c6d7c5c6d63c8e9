-- The first ten of the whole vocabulary, ranked per area.
-- uses: dense_shares, current_responses
SELECT postal_code,
       names[1] AS venue_1st, names[2] AS venue_2nd, names[3] AS venue_3rd, names[4] AS venue_4th,
       names[5] AS venue_5th, names[6] AS venue_6th, names[7] AS venue_7th, names[8] AS venue_8th,
       names[9] AS venue_9th, names[10] AS venue_10th
FROM current_responses
LEFT JOIN (SELECT postal_code, list(category ORDER BY share DESC, category) AS names FROM dense_shares GROUP BY ALL)
    USING (postal_code)
WHERE item_count > 0
