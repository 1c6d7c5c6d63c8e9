-- Position, number of non-zero rows and mean of each column of the wide share table.
-- uses: dense_shares
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS column_no,
       count(*) FILTER (share > 0) AS area_count, avg(share) AS mean_share
FROM dense_shares
GROUP BY category
