-- Each code's districts and rent once all files have arrived.
-- uses: code_rents
SELECT * FROM code_rents
