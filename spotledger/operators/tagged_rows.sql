-- The language of every spot.
-- uses: detected_languages, edit_matches
SELECT r.delivery_id, r.source_file, row_no, rowdescription AS description, detected_lang,
       coalesce(code, detected_lang) AS lang, seq AS override_seq
FROM judged_rows r
JOIN detected_languages d ON d.text IS NOT DISTINCT FROM rowdescription
LEFT JOIN (FROM edit_matches WHERE wins) e
    ON e.source_file = r.source_file AND e.text IS NOT DISTINCT FROM rowdescription
WHERE drop_reason IS NULL
