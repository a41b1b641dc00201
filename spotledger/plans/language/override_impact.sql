-- uses: tagged_rows
WITH touched AS (
    SELECT e.source_file, seq, wins, row_no, [description] AS description, lang <> detected_lang AS changed
    FROM edit_matches e JOIN tagged_rows t ON t.source_file = e.source_file AND text IS NOT DISTINCT FROM description
    WHERE delivery_id IS NULL
)
SELECT source_file, seq, code IS NOT NULL AS usable, count(DISTINCT description) AS descriptions,
       count(row_no) AS spots_matched, count(*) FILTER (wins) AS spots_won,
       count(*) FILTER (wins AND changed) AS spots_changed
FROM coded_edits LEFT JOIN touched USING (source_file, seq)
GROUP BY ALL
