WITH checks AS (
    SELECT seq, request_url AS url, date, price_chf
    FROM {{extract_check_prices}} c JOIN (SELECT DISTINCT seq, request_url FROM fetched_pages) USING (seq)
    WHERE c.url <> split_part(request_url, '?', 1) AND c.url NOT IN (SELECT url FROM prices)
)
SELECT *, price_chf <> previous_price_chf AS is_change FROM {{compared_checks}}
