-- uses: delivered_records
WITH declared AS (
    SELECT table_name, coalesce(list(column_name) FILTER (is_required), []) AS required FROM field_specs GROUP BY ALL
)
SELECT table_name,
    (SELECT count(*) FROM csv_manifest WHERE csv_manifest.table_name = declared.table_name) AS file_count,
    count(line_no) AS row_count,
    count(line_no) FILTER (NOT list_has_all(coalesce(map_keys(r), []), required)) AS incomplete_rows
FROM declared LEFT JOIN delivered_records USING (table_name)
GROUP BY table_name
