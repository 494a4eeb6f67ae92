-- Each request once, with its request key.
SELECT *, regexp_extract(request_url, '^[^?#]*\??')
          || array_to_string(list_sort(string_split(regexp_extract(request_url, '^[^?#]*\?([^#]*)', 1), '&')), '&')
          AS request_key
FROM (SELECT DISTINCT * FROM crawl_requests)
