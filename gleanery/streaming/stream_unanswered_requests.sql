SELECT DISTINCT request_id, run_id, request_url, kind, issued_at FROM crawl_requests r
WHERE NOT EXISTS (
    FROM fetched_pages p
    WHERE p.run_id = r.run_id AND p.request_url = r.request_url AND p.html IS NOT NULL
      AND p.fetched_at BETWEEN r.issued_at AND r.issued_at + INTERVAL 1 HOUR
)
