-- Each page's payload size and digest, and the first page with the same payload if that is another one.
-- Five hex digits of the digest are four letters of base32.
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                ((('0x' || substr(digest, letter // 4 * 5 + 1, 5))::BIGINT >> (15 - letter % 4 * 5)) & 31) + 1]
            FOR letter IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, payload, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_id
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
