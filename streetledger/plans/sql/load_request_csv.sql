SELECT {{typed_request_columns}}
FROM ({{request_line_fields}}) ANTI JOIN ({{quarantine_csv_rejects}}) USING (file_name, line_no)
