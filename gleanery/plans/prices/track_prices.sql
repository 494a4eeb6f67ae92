WITH page_checks AS (FROM {{extract_check_prices}}) SELECT * FROM {{check_outcomes}}
