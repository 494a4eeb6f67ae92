WITH records AS (FROM {{read_campaign_csv}})
SELECT * EXCLUDE (failures) FROM {{cleaned_records}}
QUALIFY max(len(failures)) OVER (PARTITION BY delivery_id) = 0
