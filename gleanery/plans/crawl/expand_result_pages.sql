WITH pagers AS (
    SELECT *, regexp_extract(markup, '<a>[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*</a></div><div><a[^>]*><span>Vorwärts', 1)
           AS n
    FROM {{page_markup}} WHERE portal = 'a' AND kind = 'start' AND page_template IS NOT NULL
), numbered AS (
    SELECT *, unnest(generate_series(2, TRY_CAST(n AS BIGINT))) AS page_no
    FROM pagers WHERE TRY_CAST(n AS BIGINT) <= 1000000
)
SELECT seq, page_no, run_id, canton, replace(page_template, '{page}', CAST(page_no AS VARCHAR)) AS request_url
FROM numbered
