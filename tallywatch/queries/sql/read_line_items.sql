SELECT f[1] AS invoice_id, f[2] AS line_item_id,
       try_strptime(f[3], '%Y-%m-%d')::DATE AS period_start_date,
       try_strptime(f[4], '%Y-%m-%d')::DATE AS period_end_date,
       TRY_CAST(f[5] AS DOUBLE) AS total_amount, f[6] AS canonical_line_item_id
FROM (SELECT {{csv_fields}} AS f FROM line_item_csv WHERE line_no <> 1 AND trim(raw_text) <> '')
