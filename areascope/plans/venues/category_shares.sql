-- Each category's share of each area's nearby venues.
-- uses: response_shares, current_responses
SELECT postal_code, category, venue_count, share
FROM response_shares JOIN current_responses USING (response_id)
WHERE category IS NOT NULL
