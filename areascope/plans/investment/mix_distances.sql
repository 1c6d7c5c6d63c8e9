-- The Euclidean distance between the mixes of every two different areas.
-- uses: dense_shares
WITH vectors AS (
    SELECT postal_code, list(share ORDER BY category) AS vector FROM dense_shares GROUP BY postal_code
)
SELECT a.postal_code, b.postal_code AS other_code, list_distance(a.vector, b.vector) AS mix_distance
FROM vectors a JOIN vectors b ON a.postal_code != b.postal_code
