SELECT 'a' AS portal, * FROM {{extract_ads_a}} UNION ALL SELECT 'b', * FROM {{extract_ads_b}}
