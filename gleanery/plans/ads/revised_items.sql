-- The items that the revised layouts give: those of the usual layouts once the renamed labels are changed back.
WITH relabelled AS MATERIALIZED (
    SELECT * REPLACE (replace(replace(html, '<td>Etage', '<td>Stockwerk'), '<dt>Mietzins:', '<dt>Miete:') AS html)
    FROM fetched_pages
)
SELECT * REPLACE (nullif(replace(price_chf, '’', ''), '') AS price_chf,
                  nullif(replace(utilities_chf, '’', ''), '') AS utilities_chf)
FROM (WITH fetched_pages AS (FROM relabelled) FROM {{page_items}})
