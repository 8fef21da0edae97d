-- uses: delivered_headers
WITH headers AS (
    SELECT file_name, count(column_no) AS known, count(*) - known AS unknown,
        list(column_no ORDER BY place) FILTER (column_no IS NOT NULL) AS found_order
    FROM delivered_headers LEFT JOIN field_specs USING (table_name, csv_header)
    GROUP BY file_name
),
data AS (
    SELECT file_name, count(*) AS n, count(*) FILTER (len(d.fields) <> len(h.fields)) AS ragged
    FROM delivered_lines AS d JOIN delivered_lines AS h USING (file_name)
    WHERE h.line_no = 1 AND d.line_no <> 1
    GROUP BY ALL
)
SELECT file_name, table_name,
    (SELECT count(*) FROM field_specs AS f WHERE f.table_name = m.table_name) - coalesce(known, 0) AS missing_headers,
    coalesce(unknown, 0) AS unknown_headers, coalesce(found_order <> list_sort(found_order), false) AS reordered,
    coalesce(n, 0) AS data_lines, coalesce(ragged, 0) AS ragged_lines
FROM csv_manifest AS m LEFT JOIN headers USING (file_name) LEFT JOIN data USING (file_name)
