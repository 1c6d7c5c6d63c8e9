-- Each code's newest usable response and its cluster.
-- uses: current_responses, response_labels
SELECT postal_code, response_id, item_count, cluster
FROM current_responses LEFT JOIN response_labels USING (response_id)
