-- The rows of `page_checks`, which the including statement defines, with their outcomes.
WITH fetched AS MATERIALIZED (
    SELECT c.*, EXISTS (FROM listings l WHERE l.url = p.request_url AND l.date_last_seen > c.date - 7) AS is_active
    FROM page_checks c JOIN (SELECT DISTINCT seq, request_url FROM fetched_pages) p USING (seq)
), checks AS (FROM fetched WHERE is_active)
SELECT seq, f.url, f.date, f.price_chf, previous_price_chf,
       CASE WHEN NOT is_active THEN 'not_active'
            WHEN f.price_chf IS NULL THEN 'bad_price'
            WHEN f.url NOT IN (SELECT url FROM prices) THEN 'no_history'
            WHEN previous_price_chf IS NULL THEN 'stale'
            WHEN previous_price_chf <> f.price_chf THEN 'changed' ELSE 'unchanged' END AS outcome
FROM fetched f LEFT JOIN {{compared_checks}} USING (seq)
