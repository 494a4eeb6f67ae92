SELECT run_id, request_url, portal, kind, start_url, page_template, canton, count(*) OVER request AS n_attempts
FROM (SELECT DISTINCT * FROM fetched_pages)
WINDOW request AS (PARTITION BY run_id, request_url)
QUALIFY seq = max(seq) OVER request AND count(nullif(html, '')) OVER request = 0 AND n_attempts < 3
