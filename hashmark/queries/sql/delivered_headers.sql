-- uses: delivered_lines
SELECT table_name, file_name, csv_header, min(place) AS place
FROM (
    SELECT *, unnest(fields) AS csv_header, generate_subscripts(fields, 1) AS place
    FROM delivered_lines
    WHERE line_no = 1
)
GROUP BY ALL
