-- One city's district rents in name order.
-- uses: district_rents
SELECT row_number() OVER (ORDER BY district, file_id, group_name) AS bar_no, district, rent
FROM district_rents
WHERE city = 'Velmünd'
