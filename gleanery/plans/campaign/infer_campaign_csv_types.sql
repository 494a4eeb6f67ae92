WITH lines AS MATERIALIZED (FROM {{split_lines}}), names AS (
    SELECT delivery_id, unnest(header) AS column_name, CAST(generate_subscripts(header, 1) AS INTEGER) AS column_no
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT n.*, l.line_no, l.cells[n.column_no] AS text
    FROM names n LEFT JOIN (FROM lines WHERE line_no > 1 AND fits) l USING (delivery_id)
)
SELECT delivery_id, column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN count(text) = count(TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(line_no) - count(text) AS n_nulls
FROM cells GROUP BY delivery_id, column_no, column_name
