-- The nearest saved centre of every response that has items.
-- uses: response_shares
WITH differences AS (
    SELECT response_id, cluster_no, category, CASE WHEN category IS NULL THEN 0 ELSE share END AS amount
    FROM response_shares CROSS JOIN (SELECT DISTINCT cluster_no FROM saved_centroids)
    UNION ALL
    SELECT response_id, cluster_no, category, -weight
    FROM (SELECT DISTINCT response_id FROM response_shares) CROSS JOIN saved_centroids WHERE isfinite(weight)
), distances AS (
    SELECT response_id, cluster_no, sum(gap * gap) AS squared_distance
    FROM (SELECT response_id, cluster_no, sum(amount) AS gap
          FROM differences GROUP BY response_id, cluster_no, category)
    GROUP BY response_id, cluster_no
    QUALIFY squared_distance <= min(squared_distance) OVER (PARTITION BY response_id) + 1e-12
)
SELECT response_id, min(cluster_no) AS cluster, arg_min(squared_distance, cluster_no) AS squared_distance
FROM distances
GROUP BY response_id
