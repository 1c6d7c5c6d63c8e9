-- The correlation of each category's share with rent.
-- uses: dense_shares, area_mean_rent
SELECT category, count(*) FILTER (share > 0) AS area_count, avg(rent) FILTER (share > 0) AS mean_rent,
       CASE WHEN max(share) - min(share) > 1e-9 AND max(rent) - min(rent) > 1e-9
            THEN corr(share, rent) END AS correlation
FROM dense_shares JOIN area_mean_rent USING (postal_code)
GROUP BY category
HAVING area_count > 0
