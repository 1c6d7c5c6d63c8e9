-- Each labelled area with its top ten categories.
-- uses: kmeans_assign, area_top_venues
SELECT * EXCLUDE (squared_distance) FROM kmeans_assign JOIN area_top_venues USING (postal_code)
