-- Each order's descriptions with the edits that match them, and whether that edit decides the language.
-- uses: judged_rows, coded_edits
SELECT source_file, rowdescription AS text, seq, code,
       seq = max(if(code IS NULL, NULL, seq)) OVER (PARTITION BY source_file, rowdescription) AS wins
FROM (SELECT DISTINCT source_file, rowdescription FROM judged_rows) JOIN coded_edits USING (source_file)
WHERE kind = 'exact' AND rowdescription IS NOT DISTINCT FROM match_text
   OR kind = 'pattern' AND contains(lower(rowdescription), pattern)
