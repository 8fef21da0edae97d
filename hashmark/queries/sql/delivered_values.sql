-- uses: delivered_headers
-- One row per data line and header of its file.
SELECT table_name, file_name, line_no, csv_header,
    if(fields[place] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, fields[place]) AS text,
    trim(text, ' ') AS bare,
    regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(coalesce(try_cast(bare AS DOUBLE), 'inf')) AS is_number
FROM delivered_lines JOIN delivered_headers USING (table_name, file_name)
WHERE line_no <> 1
