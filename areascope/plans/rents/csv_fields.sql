-- The fields of every non-empty line of every file. The header is row -1.
SELECT file_id, file_kind, line_no - 2 AS row_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (SELECT DISTINCT file_id, file_kind, regexp_replace(csv_text, '^\x{FEFF}', '') AS text FROM csv_files),
     unnest([part FOR part IN regexp_split_to_array(text, '\r?\n') IF part != '']) WITH ORDINALITY AS t(line, line_no)
