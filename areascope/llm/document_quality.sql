-- Each document's measures and base verdict, and its source's failure rate shrunk towards a beta prior.
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS triple
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place + 3 <= n_words
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS repeated,
        n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 5 * n_words
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, avg(failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY host
), overall AS (
    SELECT sum(docs * rate) / sum(docs) AS mean FROM hosts
), prior AS (
    SELECT mean,
        (sum(docs * (rate - mean) ** 2) / (mean * (1 - mean)) - (count(*) - 1))
            / (sum(docs) - sum(docs ** 2) / sum(docs) - (count(*) - 1)) AS correlation,
        if(correlation <= 0, 1000, least(greatest(1 / correlation - 1, 2), 1000)) AS strength
    FROM hosts, overall
    GROUP BY mean
), verdicts AS (
    SELECT host, (docs * rate + mean * strength) / (docs + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_rate, 0) <= 0.5 AS kept,
    host, host_rate, coalesce(host_rate, 0) > 0.5 AS host_blocked
FROM measured LEFT JOIN verdicts USING (host)
