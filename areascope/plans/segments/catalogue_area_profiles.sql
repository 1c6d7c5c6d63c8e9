-- Each registered area's rent, number of nearest venues and their commonest category.
-- uses: per_area_limit, area_mean_rent
SELECT postal_code, city, rent, coalesce(sum(venues), 0)::BIGINT AS venue_count,
       first(category ORDER BY venues DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM postal_areas
LEFT JOIN area_mean_rent USING (postal_code)
LEFT JOIN (SELECT postal_code, category, count(*) AS venues FROM per_area_limit GROUP BY ALL) USING (postal_code)
GROUP BY ALL
