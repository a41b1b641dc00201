-- Each description's winning language, without and with the keyword rules.
-- uses: rule_matches
WITH scores AS (
    SELECT description, keywords, lang, sum(points)::BIGINT AS score,
           (SELECT min(list_pos) FROM option_lists WHERE list_name = 'language' AND list_value = lang) AS place
    FROM (SELECT *, unnest([false, true]) AS keywords FROM rule_matches)
    WHERE keywords OR kind <> 'keyword'
    GROUP BY description, keywords, lang
), ranked AS (
    SELECT description,
           list(scores ORDER BY score DESC, place NULLS LAST, lang) FILTER (NOT keywords) AS plain,
           list(scores ORDER BY score DESC, place NULLS LAST, lang) FILTER (keywords) AS extended
    FROM scores
    GROUP BY ALL
)
SELECT description AS text,
       plain[1].lang AS detected_lang, plain[1].score AS score,
       plain[1].score IS NOT DISTINCT FROM plain[2].score AS tied,
       extended[1].lang AS lang_on, extended[1].score AS score_on
FROM ranked
