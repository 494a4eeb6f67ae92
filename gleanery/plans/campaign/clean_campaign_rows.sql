WITH records AS (FROM campaign_raw)
SELECT * EXCLUDE (failures), failures[1] AS failed_check FROM {{cleaned_records}}
