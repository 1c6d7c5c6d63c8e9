-- The lowest id that each venue reaches through namesakes at most 50 m apart.
-- uses: located_venues
WITH RECURSIVE named AS (
    SELECT *, nullif(lower(trim(regexp_replace(venue, ' +', ' ', 'g'), ' ')), '') AS name FROM located_venues
), links AS MATERIALIZED (
    SELECT a.venue_id AS src, b.venue_id AS dst
    FROM named a JOIN named b USING (name)
    WHERE 2 * 6371008.8 * asin(least(1, sqrt(
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 50
), reached AS (
    SELECT src AS venue_id, src AS origin FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = venue_id
), places AS (
    SELECT venue_id, coalesce(min(origin), venue_id) AS place_id
    FROM venues LEFT JOIN reached USING (venue_id) GROUP BY venue_id
)
SELECT *, count(*) OVER (PARTITION BY place_id) AS listing_count FROM places
