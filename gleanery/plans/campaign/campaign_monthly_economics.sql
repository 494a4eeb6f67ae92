WITH months AS (
    SELECT CAST(date_trunc('month', last_contact_date) AS DATE) AS month_start, count(*) AS n_records,
           count(*) FILTER (campaign_outcome) AS n_subscribed,
           avg(cons_price_idx) FILTER (isfinite(cons_price_idx)) AS avg_price_idx,
           avg(euribor_three_months) FILTER (isfinite(euribor_three_months)) AS avg_euribor
    FROM {{clean_campaign_rows}} WHERE campaign_outcome IS NOT NULL AND last_contact_date IS NOT NULL GROUP BY ALL
)
SELECT month_start, n_records, n_subscribed, n_subscribed / n_records AS subscription_rate,
       (SELECT e.n_subscribed / e.n_records FROM months e
        WHERE month(e.month_start) = month(m.month_start) - 1) AS previous_rate,
       (SELECT sum(e.n_subscribed) / sum(e.n_records) FROM months e
        WHERE e.month_start <= m.month_start) AS year_to_date_rate,
       avg_price_idx, avg_euribor
FROM months m
