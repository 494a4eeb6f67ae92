WITH records AS (FROM {{read_campaign_csv}}), stops AS (
    SELECT * FROM (SELECT delivery_id, line_no, unnest(failures) AS check_name FROM {{cleaned_records}})
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY list_position(
        ['education', 'credit_default', 'mortgage', 'previous_outcome', 'campaign_outcome', 'last_contact_date'],
        check_name), line_no) = 1
)
SELECT delivery_id, IF(status = 'unreadable', status, check_name) AS stopped_by, line_no AS first_line_no,
       max(delivery_id) FILTER (status = 'loaded') OVER so_far AS published_delivery_id,
       max_by(n_records, delivery_id) FILTER (status = 'loaded') OVER so_far AS n_published
FROM {{stream_campaign_deliveries}} LEFT JOIN stops USING (delivery_id)
WINDOW so_far AS (ORDER BY delivery_id)
