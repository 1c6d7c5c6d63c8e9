-- The catalogue after each venue's newest change, where that is later than the stored record.
WITH applied AS (
    SELECT c.*
    FROM (FROM venue_changes WHERE change_kind IN ('upsert', 'delete')
          QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY changed_at DESC, change_id DESC) = 1) c
    ANTI JOIN venues v ON v.venue_id = c.venue_id AND v.updated_at >= c.changed_at
), merged AS (
    SELECT DISTINCT * FROM venues ANTI JOIN applied USING (venue_id)
    UNION ALL
    SELECT venue_id, venue, venue_latitude, venue_longitude, category, postal_code, changed_at
    FROM applied WHERE change_kind = 'upsert'
)
SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM merged
