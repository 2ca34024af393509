SELECT * EXCLUDE (file_name) FROM {{stream_invoice_csv_files}}
