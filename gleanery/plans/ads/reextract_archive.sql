WITH versions AS MATERIALIZED (FROM {{archive_page_versions}}), first_fetches AS MATERIALIZED (
    SELECT * REPLACE ('ad' AS kind) FROM fetched_pages
    WHERE kind IN ('ad', 'price') AND seq IN (SELECT seq FROM versions)
), compared AS (
    WITH fetched_pages AS (FROM first_fetches)
    SELECT seq, portal, unnest(['floor', 'price_chf', 'utilities_chf']) AS field_name,
           unnest([o.floor, o.price_chf, o.utilities_chf]) AS old_value,
           unnest([n.floor, n.price_chf, n.utilities_chf]) AS new_value
    FROM {{page_items}} o JOIN {{revised_items}} n USING (seq, portal)
)
SELECT url, version_no, compared.* FROM versions JOIN compared ON versions.seq = compared.seq
WHERE old_value IS DISTINCT FROM new_value
