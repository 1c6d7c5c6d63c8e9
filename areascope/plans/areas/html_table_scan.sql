-- The third table of every page as a grid of cells.
WITH RECURSIVE tokens AS (
    SELECT page_id, token, token_no, lower(regexp_extract(token, '^<(/?[a-zA-Z]+)', 1)) AS tag
    FROM (SELECT DISTINCT page_id, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS html
          FROM postal_pages),
         unnest(regexp_extract_all(html, '<(?:"[^"]*"|[^">])*>|[^<]+')) WITH ORDINALITY AS t(token, token_no)
), nested AS (
    SELECT *, sum((tag = 'table')::INT) OVER so_far AS tables,
           sum((tag = 'table')::INT - (tag = '/table')::INT) OVER so_far AS depth
    FROM tokens WINDOW so_far AS (PARTITION BY page_id ORDER BY token_no)
), wanted AS (
    SELECT page_id, token, token_no, tag, depth - first(depth) OVER so_far AS level
    FROM nested WHERE tables >= 3
    WINDOW so_far AS (PARTITION BY page_id ORDER BY token_no)
    QUALIFY min(depth) OVER so_far >= first(depth) OVER so_far
), counted AS (
    SELECT *, sum((level = 0 AND tag = 'tr')::INT) OVER so_far AS line,
           sum((level = 0 AND tag IN ('td', 'th'))::INT) OVER so_far AS cell_no
    FROM wanted WINDOW so_far AS (PARTITION BY page_id ORDER BY token_no)
), raw_cells AS (
    SELECT page_id, cell_no, min(line)::BIGINT AS line, arg_min(token, token_no) AS opening,
           string_agg(token, '' ORDER BY token_no) FILTER (tag = '') AS raw
    FROM counted WHERE cell_no > 0 GROUP BY page_id, cell_no
), cells AS (
    SELECT page_id, cell_no, line,
           greatest(try_cast(regexp_extract(opening, '(?i)colspan="?([0-9]+)', 1) AS INT), 1) AS wide,
           greatest(try_cast(regexp_extract(opening, '(?i)rowspan="?([0-9]+)', 1) AS INT), 1) AS high,
           -- Of the named entities, only those that the directory uses.
           array_to_string([CASE WHEN part LIKE '&#x%;' THEN chr(('0' || part[3:-2])::INT)
                                 WHEN part LIKE '&#%;' THEN chr(part[3:-2]::INT)
                                 ELSE coalesce(MAP {'&amp;': '&', '&nbsp;': ' ', '&uuml;': 'ü'}[part], part) END
                            FOR part IN regexp_extract_all(raw, '&#?\w+;|[^&]+|&')], '') AS text
    FROM raw_cells
), placed AS (
    SELECT DISTINCT page_id, 0 AS cell_no, 0::BIGINT AS start, []::STRUCT(line BIGINT, col BIGINT)[] AS taken FROM cells
    UNION ALL
    SELECT page_id, cell_no, free,
           [spot FOR spot IN taken IF spot.line >= line]
           || [{line: line + n // wide, col: free + n % wide} FOR n IN range(wide * high)]
    FROM (SELECT c.*, p.taken, [col FOR col IN range(len(p.taken) + 1)
                                IF NOT list_contains(p.taken, {line: c.line, col: col})][1] AS free
          FROM placed p JOIN cells c ON c.page_id = p.page_id AND c.cell_no = p.cell_no + 1)
), grid AS (
    SELECT page_id, line + n // wide - 2 AS row_no, (start + n % wide)::INT AS col_no,
           nullif(trim(regexp_replace(text, '[\s\x{A0}]+', ' ', 'g'), ' '), '') AS cell
    FROM cells JOIN placed USING (page_id, cell_no), unnest(range(wide * high)) AS t(n)
), data_rows AS (
    SELECT DISTINCT page_id, (line - 2)::BIGINT AS row_no FROM counted WHERE line >= 2
)
SELECT r.page_id, r.row_no, h.col_no, coalesce(h.cell, 'Unnamed: ' || h.col_no) AS header, g.cell
FROM data_rows r
JOIN grid h ON h.page_id = r.page_id AND h.row_no = -1
LEFT JOIN grid g ON g.page_id = r.page_id AND g.row_no = r.row_no AND g.col_no = h.col_no
