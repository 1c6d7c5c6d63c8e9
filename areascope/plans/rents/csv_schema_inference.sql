-- Name, type and counts of each column of each file.
-- uses: csv_fields
WITH cells AS (
    SELECT h.file_id, col_no, column_name, trim(d.fields[col_no], ' ') AS value, value NOT IN ('', 'n/a') AS filled
    FROM csv_fields h CROSS JOIN unnest(h.fields) WITH ORDINALITY AS t(column_name, col_no)
    LEFT JOIN csv_fields d ON d.file_id = h.file_id AND d.row_no >= 0 AND len(d.fields) = len(h.fields)
    WHERE h.row_no = -1
)
SELECT file_id, (col_no - 1)::INT AS col_no, column_name,
       CASE WHEN count(*) FILTER (filled) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) FILTER (filled) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) FILTER (filled) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(value) AS row_count, count(*) FILTER (NOT filled) AS missing_count
FROM cells
GROUP BY file_id, cells.col_no, column_name
