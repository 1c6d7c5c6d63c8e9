-- The name rules that do something, with their text escaped for use as a replacement.
SELECT *, replace(new_text, '\', '\\') AS replacement
FROM name_rules
WHERE find_regex IS NULL OR (find_regex != '' AND try(regexp_matches('', find_regex)) IS NOT NULL)
