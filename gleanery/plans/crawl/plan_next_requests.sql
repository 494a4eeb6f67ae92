SELECT * FROM {{wanted_requests}}
QUALIFY row_number() OVER (PARTITION BY run_id, portal, request_key ORDER BY source_seq, request_url, kind) = 1
