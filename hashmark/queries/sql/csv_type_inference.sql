-- uses: delivered_values
SELECT table_name, csv_header, count(text) AS value_count,
    CASE WHEN value_count = 0 THEN 'empty'
        WHEN bool_and(lower(bare) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(bare, '[+-]?\d+'))
            AND count(try_cast(bare AS BIGINT)) = value_count THEN 'bigint'
        WHEN count(*) FILTER (is_number) = value_count THEN 'double'
        ELSE 'string' END AS inferred_type,
    declared_type
FROM delivered_headers
LEFT JOIN delivered_values USING (table_name, file_name, csv_header)
LEFT JOIN field_specs USING (table_name, csv_header)
GROUP BY table_name, csv_header, declared_type
