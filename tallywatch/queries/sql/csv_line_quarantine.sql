WITH lines AS (
    SELECT 'invoice_csv' AS source_table, *, 7 AS width, 2 AS first_date FROM invoice_csv
    UNION ALL
    SELECT 'line_item_csv', *, 6, 3 FROM line_item_csv
), records AS (
    SELECT *, {{csv_fields}} AS f FROM lines WHERE line_no <> 1 AND trim(raw_text) <> ''
)
SELECT source_table, file_name, line_no, raw_text, len(f)::INT AS field_count,
       len([d FOR d IN f[first_date:width - 2]
            IF d IS DISTINCT FROM strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d')])::INT
           AS bad_dates,
       f[width - 1] IS NOT NULL AND isfinite(TRY_CAST(f[width - 1] AS DOUBLE)) IS NOT TRUE
           AS bad_amount
FROM records
WHERE field_count <> width OR bad_dates > 0 OR bad_amount
