SELECT p.seq, p.request_url, r.request_id, r.start_url, r.page_template, r.canton
FROM fetched_pages p
LEFT JOIN crawl_requests r ON r.run_id = p.run_id AND r.request_url = p.request_url AND r.canton IS NOT NULL
WHERE p.kind <> 'price' AND p.canton IS NULL
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY r.issued_at, r.request_id) = 1
