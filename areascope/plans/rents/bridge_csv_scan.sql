-- The data lines of district-to-code files, typed and checked.
-- uses: csv_fields
SELECT file_id, row_no,
       CASE WHEN len(fields) = 2 THEN nullif(fields[1], '') END AS district,
       CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], ' *[0-9]{1,18} *')
            THEN fields[2]::BIGINT END AS postal_code,
       CASE WHEN len(fields) != 2 THEN 'bad_fields'
            WHEN district IS NULL THEN 'no_district'
            WHEN postal_code IS NULL THEN 'bad_code'
            ELSE 'ok' END AS status
FROM csv_fields
WHERE file_kind = 'bridge' AND row_no >= 0
