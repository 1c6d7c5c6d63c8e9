-- Each category's share of the items of each usable response. Items without a category have a row too.
-- uses: response_items
SELECT response_id, category, count(*) AS venue_count, count(*) / sum(count(*)) OVER (PARTITION BY response_id) AS share
FROM response_items
GROUP BY response_id, category
