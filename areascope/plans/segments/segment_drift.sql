-- How many areas went from each cluster to each other between their first and latest search.
-- uses: response_labels, checked_responses
WITH ends AS (
    SELECT first(cluster ORDER BY fetched_at, response_id) AS from_cluster,
           last(cluster ORDER BY fetched_at, response_id) AS to_cluster
    FROM checked_responses JOIN response_labels USING (response_id)
    GROUP BY postal_code HAVING count(*) > 1
)
SELECT from_cluster, to_cluster, count(*) AS area_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS fraction
FROM ends
GROUP BY from_cluster, to_cluster
