-- uses: apply_language_overrides
SELECT source_file, lang, coalesce(d.spots, 0) AS detected_spots, coalesce(f.spots, 0) AS final_spots
FROM (SELECT source_file, detected_lang AS lang, count(*) AS spots FROM apply_language_overrides GROUP BY 1, 2) d
FULL JOIN (SELECT source_file, lang, count(*) AS spots FROM apply_language_overrides GROUP BY 1, 2) f
    USING (source_file, lang)
