-- Each district's mean rent, different venues and prevailing cluster.
-- uses: postal_district_rents, response_items, current_responses, kmeans_assign
WITH areas AS (
    SELECT DISTINCT city, district, postal_code FROM postal_district_rents
), rents AS (
    SELECT city, district, avg(rent) AS rent, count(DISTINCT postal_code) AS area_count
    FROM postal_district_rents GROUP BY city, district
), sightings AS (
    SELECT city, district, service_id, category
    FROM response_items SEMI JOIN current_responses USING (response_id) JOIN areas USING (postal_code)
    WHERE service_id IS NOT NULL
), found AS (
    SELECT city, district, count(DISTINCT service_id) AS venue_count FROM sightings GROUP BY city, district
), commonest AS (
    SELECT city, district, category AS top_category
    FROM sightings WHERE category IS NOT NULL GROUP BY city, district, category
    QUALIFY row_number() OVER (PARTITION BY city, district ORDER BY count(DISTINCT service_id) DESC, category) = 1
), prevailing AS (
    SELECT city, district, cluster, count(*) / sum(count(*)) OVER (PARTITION BY city, district) AS cluster_share
    FROM areas JOIN kmeans_assign USING (postal_code) GROUP BY city, district, cluster
    QUALIFY row_number() OVER (PARTITION BY city, district ORDER BY count(*) DESC, cluster) = 1
)
SELECT city, district, rent, area_count, coalesce(venue_count, 0) AS venue_count, top_category, cluster, cluster_share
FROM rents
LEFT JOIN found USING (city, district)
LEFT JOIN commonest USING (city, district)
LEFT JOIN prevailing USING (city, district)
