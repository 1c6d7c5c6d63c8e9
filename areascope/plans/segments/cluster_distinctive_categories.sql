-- Each cluster's ten categories of highest lift.
-- uses: cluster_category_counts
WITH lifts AS (
    SELECT *, (venue_count * sum(venue_count) OVER ())
              / (sum(venue_count) OVER (PARTITION BY cluster) * sum(venue_count) OVER (PARTITION BY category)) AS lift
    FROM cluster_category_counts
)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY lift DESC, venue_count DESC, category)::INT AS rank_no,
       category, venue_count, lift
FROM lifts
WHERE venue_count >= 5
QUALIFY rank_no <= 10
