-- Where each nearby venue's 1 stands among the indicator columns.
-- uses: nearby_venues
SELECT postal_code, item_no, (SELECT count(DISTINCT category) FROM nearby_venues)::INT AS width,
       (category IS NOT NULL)::INT AS ones,
       CASE WHEN category IS NOT NULL THEN dense_rank() OVER (ORDER BY category NULLS LAST) - 1 END::INT AS hot_index
FROM nearby_venues
