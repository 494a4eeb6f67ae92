WITH records AS (FROM {{read_campaign_csv}}), faults AS (
    SELECT delivery_id, count(*) FILTER (len(failures) > 0) AS n_faulty
    FROM {{readable_deliveries}} LEFT JOIN {{cleaned_records}} USING (delivery_id) GROUP BY delivery_id
), sizes AS (
    SELECT delivery_id, count(*) FILTER (line_no > 1 AND csv_line <> '') AS n_records
    FROM campaign_lines GROUP BY delivery_id
)
SELECT delivery_id, CASE WHEN n_faulty = 0 THEN 'loaded' WHEN n_faulty > 0 THEN 'refused' ELSE 'unreadable' END
       AS status,
       n_records, n_faulty, CASE WHEN n_faulty = 0 THEN n_records ELSE 0 END AS n_written
FROM sizes LEFT JOIN faults USING (delivery_id)
