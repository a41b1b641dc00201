-- uses: tagged_rows
SELECT source_file, row_no, detected_lang, lang, override_seq FROM tagged_rows WHERE delivery_id IS NULL
