WITH plain_log AS MATERIALIZED (
    SELECT DISTINCT seq, split_part(url, '?', 1) AS url, date, TRY_CAST(regexp_extract(
        regexp_replace(translate(trim(price_chf, 'CHF .—–'), '’''', ''), '\.-$', ''),
        '^[\s\v\x85\p{Z}]*([+-]?[0-9]+)[\s\v\x85\p{Z}]*$', 1) AS BIGINT) AS price_chf
    FROM raw_prices
), restated AS (
    WITH checks AS (FROM plain_log) FROM {{compared_checks}} WHERE price_chf <> previous_price_chf
)
SELECT seq, url, date, price_chf,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'kept' END AS action
FROM {{append_price_changes}} o FULL JOIN restated n USING (seq, url, date, price_chf)
