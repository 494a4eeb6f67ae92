SELECT seq, run_id, canton, page_url, link_url AS next_url FROM {{absolute_links}} WHERE role = 'next'
