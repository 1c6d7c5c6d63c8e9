-- Upserts, and the different venues behind them, per area and UTC month.
-- uses: located_areas
WITH upserts AS (
    SELECT DISTINCT change_id, venue_id, changed_at, venue_latitude AS latitude, venue_longitude AS longitude
    FROM venue_changes
    WHERE change_kind = 'upsert' AND abs(venue_latitude) <= 90 AND abs(venue_longitude) <= 180
)
SELECT postal_code, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month_start,
       count(*) AS change_count, count(DISTINCT venue_id) AS venue_count
FROM located_areas a JOIN upserts v ON v.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE 2 * 6371008.8 * asin(least(1, sqrt(
          pow(sin(radians(v.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(v.latitude))
            * pow(sin(radians(v.longitude - a.longitude) / 2), 2)))) <= 500
GROUP BY ALL
