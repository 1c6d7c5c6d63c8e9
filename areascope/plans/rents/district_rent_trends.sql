-- Each district's mean rent and its change per year, without outliers.
-- uses: counted_reports, rent_outliers
SELECT city, district, count(*) AS report_count, avg(rent) AS mean_rent,
       CASE WHEN count(DISTINCT reported_at) > 1
            THEN regr_slope(rent, epoch_us(reported_at) / (365.25 * 86400e6)) END AS yearly_change
FROM counted_reports ANTI JOIN rent_outliers USING (report_id)
GROUP BY city, district
