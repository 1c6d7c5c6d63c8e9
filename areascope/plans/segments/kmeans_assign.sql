-- The nearest saved centre of every area that has venues.
-- uses: response_labels, current_responses
SELECT postal_code, cluster, squared_distance FROM current_responses JOIN response_labels USING (response_id)
