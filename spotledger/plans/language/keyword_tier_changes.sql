-- uses: detected_languages, landed_spots
SELECT description, detected_lang AS lang_off, lang_on, score_on, count(*) AS spots, sum(exported_rate) AS total_gross
FROM landed_spots JOIN detected_languages ON text = description
WHERE detected_lang <> lang_on
GROUP BY ALL
