-- The reports at under half or over twice their district's median.
-- uses: counted_reports
SELECT report_id, city, district, rent, median(rent) OVER peers AS district_median,
    count(*) OVER peers AS district_reports
FROM counted_reports
WINDOW peers AS (PARTITION BY city, district)
QUALIFY district_median > 0 AND (rent < district_median / 2 OR rent > district_median * 2)
