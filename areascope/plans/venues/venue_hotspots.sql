-- Core, border and noise venues, from all pairs at most 100 m apart.
-- uses: located_venues
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT a.venue_id AS src, b.venue_id AS dst
    FROM located_venues a JOIN located_venues b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100
), cores AS (
    SELECT src AS venue_id FROM pairs GROUP BY src HAVING count(*) >= 10
), links AS MATERIALIZED (
    FROM pairs WHERE src IN (FROM cores) AND dst IN (FROM cores)
), reached AS (
    SELECT src AS venue_id, src AS origin FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = venue_id
), hotspots AS (
    SELECT venue_id AS dst, min(origin) AS hotspot FROM reached GROUP BY venue_id
)
SELECT src AS venue_id,
       CASE WHEN count(*) >= 10 THEN 'core' WHEN count(hotspot) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(hotspot) AS hotspot_id
FROM pairs LEFT JOIN hotspots USING (dst)
GROUP BY src
