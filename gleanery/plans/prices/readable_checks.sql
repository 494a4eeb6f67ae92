SELECT * FROM (
    SELECT DISTINCT seq, split_part(url, '?', 1) AS url, date,
           TRY_CAST(regexp_extract(trim(price_chf, 'CHF .—–'),
                                   '^[\s\v\x85\p{Z}]*([+-]?[0-9]+)[\s\v\x85\p{Z}]*$', 1) AS BIGINT) AS price_chf
    FROM raw_prices
) WHERE price_chf IS NOT NULL
