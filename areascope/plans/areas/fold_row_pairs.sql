-- Every two rows of a page's table as one record.
-- uses: html_table_scan
SELECT page_id, row_no // 2 AS record_no, col_no, header, coalesce(string_agg(cell, ' ' ORDER BY row_no), '') AS folded
FROM html_table_scan
GROUP BY ALL
