-- uses: delivered_values
-- One row per data line, with a map from column name to its text where that fits the declared type.
SELECT table_name, file_name, line_no, map_from_entries(list((column_name, text)) FILTER (fits)) AS r
FROM (
    SELECT *, CASE declared_type
        WHEN 'INT64' THEN is_number AND try_cast(bare AS DECIMAL(38, 18)) % 1 = 0
            AND try_cast(bare AS BIGINT) IS NOT NULL
        WHEN 'FLOAT64' THEN is_number
        WHEN 'BOOLEAN' THEN lower(text) IN ('true', 'false')
        WHEN 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
        WHEN 'TIMESTAMP' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
            AND try_cast(text AS TIMESTAMP) IS NOT NULL
        ELSE declared_type IS NOT NULL AND text IS NOT NULL END AS fits
    FROM delivered_values LEFT JOIN field_specs USING (table_name, csv_header)
)
GROUP BY ALL
