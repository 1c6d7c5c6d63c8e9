-- Every cell of every data line that is as wide as its header, with its column's name and type.
-- uses: csv_fields, csv_schema_inference
WITH headers AS (
    SELECT file_id, col_no, inferred_type, coalesce(nullif(column_name, ''), 'Unnamed: ' || col_no) AS name
    FROM csv_schema_inference
), counted AS (
    SELECT *, list(name) OVER (PARTITION BY file_id) AS names,
           row_number() OVER (PARTITION BY file_id, name ORDER BY col_no) - 1 AS earlier
    FROM headers
), cells AS (
    SELECT file_id, row_no, col_no, inferred_type AS column_type,
           coalesce([name || '.' || n FOR n IN range(1, len(names) + 1)
                     IF NOT list_contains(names, name || '.' || n)][earlier], name) AS column_name,
           CASE WHEN trim(fields[col_no + 1], ' ') NOT IN ('', 'n/a') THEN fields[col_no + 1] END AS value
    FROM counted JOIN csv_fields USING (file_id)
    WHERE row_no >= 0 AND len(fields) = len(names)
)
SELECT file_id, row_no, col_no, column_name, column_type,
       CASE WHEN column_type = 'integer' THEN value::BIGINT END AS integer_value,
       CASE WHEN column_type = 'float' THEN value::DOUBLE END AS float_value,
       CASE WHEN column_type = 'text' THEN value END AS text_value
FROM cells
