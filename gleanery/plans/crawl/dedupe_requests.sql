SELECT run_id, request_key, request_id, request_url, kind, canton,
       count(*) OVER (PARTITION BY run_id, request_key) AS n_requests
FROM {{keyed_requests}}
QUALIFY row_number() OVER (PARTITION BY run_id, request_key ORDER BY issued_at, request_id) = 1
