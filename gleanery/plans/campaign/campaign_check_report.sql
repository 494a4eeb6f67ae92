WITH records AS (FROM campaign_raw), checked AS (
    SELECT *, unnest(['education', 'credit_default', 'mortgage', 'previous_outcome', 'campaign_outcome',
                      'last_contact_date']) AS check_name
    FROM {{cleaned_records}}
)
SELECT delivery_id, check_name, count(*) AS n_rows, count(*) FILTER (check_name IN failures) AS n_violations,
       min(line_no) FILTER (check_name IN failures) AS first_line_no, max(len(failures)) = 0 AS delivery_passes
FROM checked GROUP BY delivery_id, check_name
