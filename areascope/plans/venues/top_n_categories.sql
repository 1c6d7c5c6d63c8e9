-- The ten commonest categories within 500 m of each area.
-- uses: radius_join
WITH shares AS (
    SELECT postal_code, category, count(*) AS venue_count,
           count(*) / sum(count(*)) OVER (PARTITION BY postal_code) AS share
    FROM radius_join GROUP BY postal_code, category
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY venue_count DESC, category)::INT AS rank_no
    FROM shares WHERE category IS NOT NULL
)
SELECT postal_code, rank_no,
       rank_no || coalesce(['st', 'nd', 'rd'][rank_no], 'th') || ' Most Common Venue' AS rank_label,
       category, venue_count, share
FROM ranked
WHERE rank_no <= 10
