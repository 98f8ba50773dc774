WITH lines AS (
    SELECT line_id, source_table, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line
    FROM csv_lines
)
SELECT
    line_id,
    source_table,
    [
        nullif(regexp_replace(field[2:], '(?s)^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(',' || line, ',(?:[^,"]|"[^"]*"?)*')
    ] AS fields
FROM lines
WHERE line <> '' AND NOT starts_with(line, if(source_table = 'sellers', 'seller_id,', 'order_id,'))
