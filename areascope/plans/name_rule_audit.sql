-- Whether each name rule can still act.
-- uses: rule_sequence, newest_files
SELECT DISTINCT rule_id, applies_to, file_id, file_name,
       CASE WHEN applies_to NOT IN ('place', 'rent_before', 'rent_after', 'bridge', 'venue') THEN 'unknown_sort'
            WHEN rule_id NOT IN (SELECT rule_id FROM rule_sequence) THEN 'bad_pattern'
            WHEN find_regex IS NULL AND (applies_to = 'bridge' AND first_row <= last_row) IS NOT TRUE THEN 'bad_range'
            WHEN file_id IS NULL THEN 'active'
            WHEN file_kind IS NULL THEN 'unknown_file'
            WHEN split_part(applies_to, '_', 1) != file_kind THEN 'wrong_file_kind'
            WHEN file_id NOT IN (SELECT file_id FROM newest_files) THEN 'superseded_file'
            ELSE 'active' END AS status
FROM name_rules LEFT JOIN csv_files USING (file_id)
