-- The best gazetteer entry for each lookup.
WITH asked AS (
    SELECT DISTINCT lookup_id, regexp_extract(address, '(?s)^(.*),([^,]*)$', ['place', 'country']) AS part
    FROM address_lookups
), known AS (
    SELECT * REPLACE (nullif(lower(trim(place, ' ')), '') AS place, nullif(lower(trim(country, ' ')), '') AS country)
    FROM gazetteer WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT lookup_id, entry_id, latitude, longitude
FROM asked LEFT JOIN known ON place = lower(trim(part.place, ' ')) AND country = lower(trim(part.country, ' '))
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY priority NULLS LAST, entry_id) = 1
