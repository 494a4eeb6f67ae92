WITH counts AS (
    SELECT previous_outcome, number_contacts, count(*) AS n_records, count(*) FILTER (campaign_outcome) AS n_subscribed
    FROM {{clean_campaign_rows}}
    WHERE number_contacts >= 1 AND campaign_outcome IS NOT NULL AND previous_outcome IS NOT NULL GROUP BY ALL
)
SELECT c.*, CAST(sum(o.n_records) FILTER (o.number_contacts >= c.number_contacts) AS BIGINT) AS n_reached,
       c.n_subscribed / n_reached AS call_yield,
       sum(o.n_subscribed) FILTER (o.number_contacts <= c.number_contacts) / nullif(sum(o.n_subscribed), 0)
           AS cumulative_share
FROM counts c JOIN counts o ON o.previous_outcome = c.previous_outcome
GROUP BY c.previous_outcome, c.number_contacts, c.n_records, c.n_subscribed
