-- Each code's newest usable response.
-- uses: checked_responses
SELECT postal_code, response_id, fetched_at, len(items)::INT AS item_count
FROM checked_responses
WHERE status = 'usable'
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY fetched_at DESC, response_id DESC) = 1
