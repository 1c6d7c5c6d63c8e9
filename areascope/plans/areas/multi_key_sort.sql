-- The district list with each row's position in the directory.
SELECT row_no, row_number() OVER (ORDER BY postal_code NULLS LAST, district NULLS LAST, row_no) AS sort_no,
       postal_code, district
FROM district_codes
