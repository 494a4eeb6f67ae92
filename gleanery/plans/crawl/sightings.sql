SELECT seq, portal, link_key AS url, day
FROM {{extract_result_links}}
JOIN (SELECT DISTINCT seq, CAST(fetched_at AS DATE) AS day FROM fetched_pages) USING (seq)
