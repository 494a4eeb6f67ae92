WITH checked AS (
    SELECT seq, date_scraped, unnest(['bad_price', 'bad_zip', 'no_rooms', 'no_location']) AS check_name,
           unnest([price_chf IS NULL, NOT regexp_full_match(coalesce(zip_code, ''), '\p{Nd}{4}'), rooms IS NULL,
                   address || city || canton IS NULL]) AS fails
    FROM {{validate_listing_items}}
)
SELECT date_scraped, check_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_violations,
       min(seq) FILTER (fails) AS first_seq
FROM checked GROUP BY ALL
