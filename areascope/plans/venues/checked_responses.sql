-- Each response once, with its status and, if it is usable, the items of its first group.
SELECT * EXCLUDE (body),
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body, '$.response.groups[0].items') = 'ARRAY' THEN 'usable'
            ELSE 'no_items' END AS status,
       CASE WHEN status = 'usable' THEN json_extract(body, '$.response.groups[0].items[*]') END AS items
FROM (SELECT DISTINCT * FROM venue_responses)
