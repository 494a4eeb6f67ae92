WITH cells AS (
    SELECT delivery_id, line_no, unnest(header) AS name, unnest(cells) AS text, generate_subscripts(header, 1) AS place
    FROM {{split_lines}} WHERE line_no > 1 AND delivery_id IN {{readable_deliveries}}
), texts AS (
    FROM (SELECT * EXCLUDE (place) FROM cells QUALIFY place = min(place) OVER (PARTITION BY delivery_id, name))
    PIVOT (max(text) FOR name IN (
        'client_id', 'age', 'job', 'marital', 'education', 'credit_default', 'mortgage', 'month', 'day',
        'contact_duration', 'number_contacts', 'previous_campaign_contacts', 'previous_outcome', 'cons_price_idx',
        'euribor_three_months', 'campaign_outcome'))
), typed AS (
    SELECT delivery_id, line_no, job, marital, education, credit_default, mortgage, month, previous_outcome,
           campaign_outcome,
           TRY_CAST(regexp_extract(COLUMNS('^(client_id|age|day|.*contact.*)$'), '^[+-]?[0-9]+$') AS BIGINT),
           TRY_CAST(regexp_extract(COLUMNS('^(cons|euribor)_.*'), '^[+-]?[0-9]*\.?[0-9]*$') AS DOUBLE)
    FROM texts
)
SELECT delivery_id, line_no, client_id, age, job, marital, education, credit_default, mortgage, month, day,
       contact_duration, number_contacts, previous_campaign_contacts, previous_outcome, cons_price_idx,
       euribor_three_months, campaign_outcome
FROM typed
