-- Holds for tables without pages beyond repair and without absurd pagers.
SELECT DISTINCT seq, run_id, portal, kind, url, IF(html IS NULL, 'fetch_failed', 'empty_page') AS reason
FROM fetched_pages WHERE coalesce(html, '') = ''
