-- The header and the non-empty data lines of every listed file, split into unquoted fields.
SELECT table_name, file_name, line_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM csv_lines JOIN csv_manifest USING (file_name)
WHERE line_no = 1 OR line <> ''
