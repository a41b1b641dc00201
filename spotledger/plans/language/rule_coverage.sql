-- uses: tagged_rows
SELECT rule_id, count(row_no) AS spots, count(DISTINCT t.description) AS descriptions,
       count(DISTINCT source_file) AS order_count,
       count(*) FILTER (detected_lang <> r.lang) AS outscored,
       count(*) FILTER (detected_lang = r.lang AND t.lang <> r.lang) AS overruled
FROM language_rules r
LEFT JOIN rule_matches m USING (rule_id)
LEFT JOIN (FROM tagged_rows WHERE delivery_id IS NULL) t ON t.description = m.description
WHERE r.kind IN ('title', 'word')
GROUP BY ALL
