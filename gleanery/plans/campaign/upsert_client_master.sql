SELECT client_id, age, job, marital, education, credit_default, mortgage,
       min(delivery_id) OVER client AS first_delivery_id, delivery_id AS last_delivery_id,
       count(*) OVER client AS n_records
FROM {{clean_campaign_rows}} WHERE failed_check IS NULL AND client_id IS NOT NULL
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY delivery_id DESC, line_no DESC) = 1
