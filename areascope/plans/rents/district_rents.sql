-- The mean rent of each district of each current rent file.
-- uses: edition_rents, newest_files
SELECT * FROM edition_rents SEMI JOIN newest_files USING (file_id)
