-- Each non-empty line with its unquoted fields, which are null if a quote is not closed, and its file's header.
WITH texts AS (
    SELECT delivery_id, line_no, CASE WHEN line_no = 1 THEN ltrim(csv_line, chr(65279)) ELSE csv_line END AS text
    FROM campaign_lines
), split AS (
    SELECT delivery_id, line_no,
           CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",][^,]*|))*') THEN list_transform(
               regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) END AS fields
    FROM texts WHERE text <> ''
)
SELECT s.*, h.fields AS header, coalesce(len(s.fields) <= len(h.fields), false) AS fits,
       list_transform(s.fields, lambda field:
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN field END) AS cells
FROM split s LEFT JOIN split h ON h.delivery_id = s.delivery_id AND h.line_no = 1
