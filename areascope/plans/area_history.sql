-- Each code's state at every instant at which anything was delivered, with unchanged states merged.
-- uses: listed_places, editions, edition_pairs, edition_rents, checked_responses, response_labels
WITH instants AS (
    SELECT fetched_at AS instant FROM postal_pages
    UNION SELECT issued_at FROM csv_files
    UNION SELECT fetched_at FROM venue_responses
), places AS (
    SELECT instant, postal_code, city, latitude, longitude
    FROM instants JOIN listed_places ON fetched_at <= instant
    QUALIFY row_number() OVER (PARTITION BY instant, postal_code ORDER BY fetched_at DESC, page_id DESC, record_no) = 1
), files AS (
    SELECT instant, file_id
    FROM instants JOIN editions ON issued_at <= instant
    QUALIFY row_number() OVER (PARTITION BY instant, file_kind, file_name ORDER BY issued_at DESC, file_id DESC) = 1
), rents AS (
    SELECT instant, postal_code, string_agg(district, '//' ORDER BY district) AS combined_districts, avg(rent) AS rent
    FROM (FROM files JOIN edition_pairs USING (file_id))
    JOIN (FROM files JOIN edition_rents USING (file_id)) USING (instant, city, district)
    GROUP BY instant, postal_code
), searches AS (
    SELECT instant, postal_code, response_id
    FROM instants JOIN checked_responses ON fetched_at <= instant AND status = 'usable'
    QUALIFY row_number() OVER (PARTITION BY instant, postal_code ORDER BY fetched_at DESC, response_id DESC) = 1
), changes AS (
    SELECT postal_code, instant, city, combined_districts, rent, latitude, longitude, cluster
    FROM places
    LEFT JOIN rents USING (instant, postal_code)
    LEFT JOIN searches USING (instant, postal_code)
    LEFT JOIN response_labels USING (response_id)
    WINDOW earlier AS (PARTITION BY postal_code ORDER BY instant)
    QUALIFY (city, combined_districts, rent IS NULL, latitude, longitude, cluster)
            IS DISTINCT FROM lag((city, combined_districts, rent IS NULL, latitude, longitude, cluster)) OVER earlier
         OR abs(rent - lag(rent) OVER earlier) > 1e-9
)
SELECT postal_code, instant AS valid_from, lead(instant) OVER (PARTITION BY postal_code ORDER BY instant) AS valid_to,
       city, combined_districts, rent, latitude, longitude, cluster
FROM changes
QUALIFY combined_districts IS NOT NULL
