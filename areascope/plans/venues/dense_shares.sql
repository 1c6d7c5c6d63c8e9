-- The share of every category of the vocabulary in every area that has venues, 0 where it is absent.
-- uses: category_shares, current_responses
SELECT postal_code, category, coalesce(share, 0) AS share
FROM (SELECT postal_code FROM current_responses WHERE item_count > 0)
CROSS JOIN (SELECT DISTINCT category FROM category_shares)
LEFT JOIN category_shares USING (postal_code, category)
