-- Rows, columns and filled values of the tabular inputs.
WITH shapes AS (
    SELECT 'postal_areas' AS table_name, (SELECT list(column_name) FROM (DESCRIBE postal_areas)) AS names,
           (SELECT count(*) FROM postal_areas) AS row_count, [*COLUMNS(*)] AS filled
    FROM (SELECT count(CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM postal_areas)
    UNION ALL
    SELECT 'rent_reports', (SELECT list(column_name) FROM (DESCRIBE rent_reports)),
           (SELECT count(*) FROM rent_reports), [*COLUMNS(*)]
    FROM (SELECT count(CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM rent_reports)
    UNION ALL
    SELECT 'district_codes', (SELECT list(column_name) FROM (DESCRIBE district_codes)),
           (SELECT count(*) FROM district_codes), [*COLUMNS(*)]
    FROM (SELECT count(CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM district_codes)
    UNION ALL
    SELECT 'venues', (SELECT list(column_name) FROM (DESCRIBE venues)),
           (SELECT count(*) FROM venues), [*COLUMNS(*)]
    FROM (SELECT count(CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM venues)
    UNION ALL
    SELECT 'gazetteer', (SELECT list(column_name) FROM (DESCRIBE gazetteer)),
           (SELECT count(*) FROM gazetteer), [*COLUMNS(*)]
    FROM (SELECT count(CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                            THEN COLUMNS(*) END) FROM gazetteer)
)
SELECT table_name, column_name, (col_no - 1)::INT AS col_no, row_count, len(names)::INT AS column_count,
       filled[t.col_no] AS filled_count
FROM shapes, unnest(names) WITH ORDINALITY AS t(column_name, col_no)
