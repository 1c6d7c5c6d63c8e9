-- Each district's reports and mean rent per UTC month.
-- uses: counted_reports
SELECT city, district, date_trunc('month', make_timestamp(epoch_us(reported_at)))::DATE AS month_start,
       count(*) AS report_count, avg(rent) AS mean_rent
FROM counted_reports
GROUP BY ALL
