-- The rows of `records`, which the including statement defines, cleaned and with the list of checks they fail.
WITH cleaned AS (
    SELECT delivery_id, line_no, client_id, age, replace(job, '.', '_') AS job, marital,
           nullif(replace(education, '.', '_'), 'unknown') AS education,
           MAP {'yes': true, 'no': false, 'unknown': false}[credit_default] AS credit_default,
           MAP {'yes': true, 'no': false, 'unknown': false}[mortgage] AS mortgage,
           number_contacts, contact_duration, previous_campaign_contacts,
           MAP {'success': true, 'failure': false, 'nonexistent': false}[previous_outcome] AS previous_outcome,
           MAP {'yes': true, 'no': false}[campaign_outcome] AS campaign_outcome,
           TRY(make_date(2022, coalesce(
               list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                   month),
               TRY_CAST(regexp_extract(month, '^[0-9]+$') AS INTEGER)), day)) AS last_contact_date,
           cons_price_idx, euribor_three_months, month IS NOT NULL AND day IS NOT NULL AS has_date_parts
    FROM records
)
SELECT * EXCLUDE (has_date_parts), list_where(
    ['education', 'credit_default', 'mortgage', 'previous_outcome', 'campaign_outcome', 'last_contact_date'],
    [coalesce(contains(education, 'unknown'), false), credit_default IS NULL, mortgage IS NULL,
        previous_outcome IS NULL,
     campaign_outcome IS NULL, has_date_parts AND last_contact_date IS NULL]) AS failures
FROM cleaned
