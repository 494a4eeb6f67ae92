WITH mended AS (
    WITH items AS (
        SELECT DISTINCT * REPLACE (
            regexp_replace(regexp_replace(price_chf, '[’'']', '', 'g'), '\.-$', '') AS price_chf,
            regexp_replace(regexp_replace(utilities_chf, '[’'']', '', 'g'), '\.-$', '') AS utilities_chf
        ) FROM raw_listings
    )
    SELECT * FROM {{judged_items}}
)
SELECT seq, m.url, v.reject_reason AS old_reason, m.reject_reason AS new_reason, m.price_chf, m.utilities_chf
FROM {{validate_listing_items}} v JOIN mended m USING (seq)
WHERE v.reject_reason IS DISTINCT FROM m.reject_reason OR v.utilities_chf IS DISTINCT FROM m.utilities_chf
