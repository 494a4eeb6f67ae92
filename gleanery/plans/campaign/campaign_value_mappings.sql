WITH pairs AS (
    SELECT unnest(['job', 'marital', 'education', 'credit_default', 'mortgage', 'previous_outcome', 'campaign_outcome',
                   'month']) AS column_name,
           unnest([r.job, r.marital, r.education, r.credit_default, r.mortgage, r.previous_outcome, r.campaign_outcome,
                   r.month]) AS delivered,
           unnest([c.job, c.marital, c.education]
                  || CAST([c.credit_default, c.mortgage, c.previous_outcome, c.campaign_outcome] AS VARCHAR[])
                  || [CAST(coalesce(
                      list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), r.month),
                      TRY_CAST(regexp_extract(r.month, '^[0-9]+$') AS INTEGER)) AS VARCHAR)]) AS cleaned
    FROM campaign_raw r JOIN {{clean_campaign_rows}} c USING (delivery_id, line_no)
)
SELECT *, count(*) AS n_records FROM pairs GROUP BY ALL
