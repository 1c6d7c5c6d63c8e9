-- The data lines of rent files, typed and checked.
-- uses: csv_fields
SELECT file_id, row_no,
       CASE WHEN len(fields) = 2 THEN nullif(fields[1], '') END AS district,
       CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], ' *-?[0-9]+(\.[0-9]+)? *')
            THEN fields[2]::DOUBLE END AS rent,
       CASE WHEN len(fields) != 2 THEN 'bad_fields'
            WHEN district IS NULL THEN 'no_district'
            WHEN rent IS NULL AND trim(fields[2], ' ') NOT IN ('', 'n/a') THEN 'bad_rent'
            ELSE 'ok' END AS status
FROM csv_fields
WHERE file_kind = 'rent' AND row_no >= 0
