-- uses: tagged_rows
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY detected_lang, min(row_no)) AS review_no,
       description, detected_lang AS lang, count(*) AS spots, min(row_no) AS first_row_no,
       (sum(count(*)) OVER (PARTITION BY source_file, detected_lang))::BIGINT AS lang_spots
FROM tagged_rows
WHERE delivery_id IS NULL
GROUP BY source_file, description, detected_lang
