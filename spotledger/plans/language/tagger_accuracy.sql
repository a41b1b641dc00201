-- uses: detected_languages
WITH answers AS (
    SELECT lang AS label,
           unnest(['weighted', 'with_keywords', 'first_keyword']) AS tagger,
           unnest([detected_lang, lang_on, simple]) AS answer
    FROM (SELECT *,
       CASE WHEN contains(description, 'Chinese') THEN 'M' WHEN contains(description, 'Filipino') THEN 'T'
            WHEN contains(description, 'Hmong') THEN 'Hm' WHEN contains(description, 'South Asian') THEN 'SA'
            WHEN contains(description, 'Vietnamese') THEN 'V' ELSE 'E' END AS simple FROM language_labels)
    JOIN detected_languages ON text IS NOT DISTINCT FROM description
    WHERE lang IS NOT NULL
)
SELECT tagger, lang, count(*) FILTER (label = lang) AS labelled, count(*) FILTER (answer = lang) AS predicted,
       count(*) FILTER (label = lang AND answer = lang) AS correct,
       correct / nullif(predicted, 0) AS precision_rate, correct / nullif(labelled, 0) AS recall_rate
FROM (SELECT tagger, label AS lang FROM answers UNION SELECT tagger, answer FROM answers) JOIN answers USING (tagger)
GROUP BY tagger, lang
