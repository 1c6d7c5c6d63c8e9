-- The accepted lines of the current district-to-code files, after their rules.
-- uses: edition_pairs, newest_files
SELECT postal_code, city, district FROM edition_pairs SEMI JOIN newest_files USING (file_id)
