SELECT file_name, f[1] AS invoice_id,
       try_strptime(f[2], '%Y-%m-%d')::DATE AS invoice_date,
       try_strptime(f[3], '%Y-%m-%d')::DATE AS due_date,
       try_strptime(f[4], '%Y-%m-%d')::DATE AS period_start_date,
       try_strptime(f[5], '%Y-%m-%d')::DATE AS period_end_date,
       TRY_CAST(f[6] AS DOUBLE) AS total_amount, f[7] AS canonical_vendor_id
FROM (SELECT file_name, {{csv_fields}} AS f
      FROM invoice_csv
      WHERE line_no <> 1 AND trim(raw_text) <> '')
