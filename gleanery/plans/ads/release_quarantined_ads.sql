WITH quarantine AS MATERIALIZED (FROM {{quarantine_ad_pages}}), seen AS MATERIALIZED (FROM {{sightings}}),
known AS MATERIALIZED (SELECT url FROM {{stream_ingest_listings}}), restored AS MATERIALIZED (
    SELECT p.* REPLACE (coalesce(p.canton, r.canton) AS canton)
    FROM fetched_pages p LEFT JOIN {{restore_page_context}} r ON p.seq = r.seq
    WHERE p.seq IN (SELECT seq FROM quarantine)
), items AS MATERIALIZED (WITH fetched_pages AS (FROM restored) FROM {{revised_items}}), outcomes AS (
    SELECT *, CASE WHEN reject_reason IS NOT NULL THEN reject_reason WHEN url IN (FROM known) THEN 'known'
                   WHEN seq = min(seq) OVER (PARTITION BY url, reject_reason) THEN 'released'
                   ELSE 'duplicate' END AS outcome
    FROM {{judged_items}}
)
SELECT seq, q.url, q.reject_reason AS old_reason, outcome, canton, price_chf,
       IF(outcome = 'released', greatest(date_scraped, (SELECT max(day) FROM seen WHERE seen.url = q.url)), NULL)
           AS date_last_seen
FROM quarantine q JOIN outcomes USING (seq)
