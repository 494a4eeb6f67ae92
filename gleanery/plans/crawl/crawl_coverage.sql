WITH flagged AS (
    SELECT *, EXISTS (
        FROM fetched_pages p WHERE p.run_id = e.run_id AND p.request_url = e.request_url AND p.html <> ''
    ) AS is_served
    FROM {{expand_result_pages}} e
)
SELECT seq, run_id, canton, count(*) AS n_expected, count(*) FILTER (is_served) AS n_served,
       coalesce(list(page_no ORDER BY page_no) FILTER (NOT is_served), []) AS missing_pages
FROM flagged GROUP BY seq, run_id, canton
