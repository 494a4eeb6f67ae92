SELECT delivery_id FROM {{split_lines}} GROUP BY delivery_id
HAVING bool_and(fits AND list_has_all(header, [
    'client_id', 'age', 'job', 'marital', 'education', 'credit_default', 'mortgage', 'month', 'day', 'contact_duration',
    'number_contacts', 'previous_campaign_contacts', 'previous_outcome', 'cons_price_idx', 'euribor_three_months',
    'campaign_outcome']))
