-- uses: rule_matches
WITH labels AS (
    SELECT lang, regexp_extract_all(lower(description), '\pL+') AS words,
           description NOT IN (SELECT description FROM rule_matches WHERE kind IN ('title', 'word')) AS unknown
    FROM language_labels
    WHERE description IS NOT NULL AND lang IS NOT NULL
), phrases AS (
    SELECT *, unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase
    FROM labels
), votes AS (
    SELECT phrase, lang, (sum(count(*)) OVER (PARTITION BY phrase))::BIGINT AS support, count(*) AS agreeing,
           count(*) FILTER (unknown) AS uncovered
    FROM phrases
    GROUP BY phrase, lang
)
SELECT * FROM votes WHERE lang <> 'E' AND agreeing * 10 >= support * 9 AND uncovered >= 3
