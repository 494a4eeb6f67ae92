SELECT CAST(grouping(job, education, marital) AS INTEGER) AS rolled_up, job, education, marital, count(*) AS n_records,
       count(DISTINCT client_id) AS n_clients, count(*) FILTER (campaign_outcome) AS n_subscribed,
       n_subscribed / n_records AS subscription_rate
FROM {{clean_campaign_rows}} WHERE campaign_outcome IS NOT NULL
GROUP BY CUBE (job, education, marital) HAVING count(*) > 0
