SELECT * FROM typed_reports
