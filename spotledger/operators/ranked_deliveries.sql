-- The deliveries that are exports. Age 1 is the latest of its name.
SELECT *,
       row_number() OVER (PARTITION BY source_file ORDER BY arrived_at DESC, delivery_id DESC) AS age,
       string_split(file_text, chr(10)) AS lines
FROM export_files
WHERE ends_with(source_file, '.csv') AND NOT contains(source_file, '/')
