WITH checks AS (FROM {{readable_checks}})
SELECT * FROM {{compared_checks}} WHERE price_chf <> previous_price_chf
