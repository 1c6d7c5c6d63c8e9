-- The rules that act on each file, numbered per sort in the order in which they act.
-- uses: editions, rule_sequence
SELECT f.file_id, r.* EXCLUDE (file_id), row_number() OVER (PARTITION BY f.file_id, applies_to ORDER BY rule_id) AS step
FROM editions f JOIN rule_sequence r ON coalesce(r.file_id, f.file_id) = f.file_id
WHERE find_regex IS NOT NULL OR applies_to = 'bridge'
