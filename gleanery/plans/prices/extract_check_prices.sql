SELECT seq, split_part(url, '?', 1) AS url, day AS date, nullif(trim(in_price[1], 'CHF .—–'), '') AS price_text,
       TRY_CAST(regexp_extract(price_text, '^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*$', 1) AS BIGINT) AS price_chf
FROM {{layout_a_nodes}} WHERE kind = 'price'
