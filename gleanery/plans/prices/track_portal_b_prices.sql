WITH texts AS (
    SELECT seq, url, day AS date,
           regexp_extract(markup, '<dt>Miete:(?:</dt>\s*)?<dd>(?:</?span>)*[^<]+(?:</?span>)+([^<]+)', 1) AS text
    FROM {{page_markup}} WHERE portal = 'b' AND kind = 'price'
), checks AS (
    SELECT *, TRY_CAST(regexp_extract(replace(trim(text, 'CHF .—–'), '’', ''),
                                      '^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*$', 1) AS BIGINT) AS price_chf
    FROM texts
)
SELECT * FROM {{compared_checks}} WHERE price_chf <> previous_price_chf
