-- The names that at least a thousandth of the named venues hold.
SELECT lower(trim(regexp_replace(venue, ' +', ' ', 'g'), ' ')) AS chain_name, count(DISTINCT venue_id) AS venue_estimate
FROM venues
WHERE trim(venue, ' ') != ''
GROUP BY chain_name
QUALIFY 1000 * venue_estimate >= sum(venue_estimate) OVER ()
