-- Categories that equal a commoner one once case, spacing and Unicode form are set aside.
SELECT category, venue_count, first(category) OVER spellings AS preferred
FROM (SELECT category, count(DISTINCT venue_id) AS venue_count FROM venues GROUP BY category)
WINDOW spellings AS (PARTITION BY nfc_normalize(lower(trim(regexp_replace(category, ' +', ' ', 'g'), ' ')))
                     ORDER BY venue_count DESC, category)
QUALIFY category != preferred
