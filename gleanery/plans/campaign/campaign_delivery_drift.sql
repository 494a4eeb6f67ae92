WITH cells AS (
    FROM campaign_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        job, marital, education, credit_default, mortgage, previous_outcome, campaign_outcome))
), overall AS (
    SELECT column_name, text, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM cells GROUP BY column_name, text
), gaps AS (
    SELECT delivery_id, column_name, count(*) AS n_records,
           abs(count(*) FILTER (c.text IS NOT DISTINCT FROM o.text) / count(*) - share) AS gap
    FROM cells c JOIN overall o USING (column_name) GROUP BY delivery_id, column_name, o.text, share
)
SELECT delivery_id, column_name, n_records, sum(gap) / 2 AS distance FROM gaps GROUP BY ALL
