-- Every known description with each rule that matches it, and with the one point that English always has.
-- uses: judged_rows
WITH texts AS (
    SELECT rowdescription AS description FROM judged_rows UNION SELECT description FROM language_labels
), found AS (
    SELECT *, ' ' || lower(description) || ' ' AS padded, lower(rule_text) AS needle
    FROM texts JOIN language_rules ON contains(lower(description), lower(rule_text))
)
SELECT description, rule_id, kind, lang, CASE kind WHEN 'title' THEN 10 WHEN 'keyword' THEN 5 ELSE 3 END AS points
FROM found
WHERE kind IN ('title', 'keyword') OR kind = 'word' AND list_bool_or([
    substr(padded, i, length(needle)) = needle
        AND NOT regexp_matches(padded[i - 1] || padded[i + length(needle)], '[\pL\pN_]')
    FOR i IN range(2, length(padded) + 1)])
UNION ALL
SELECT description, NULL, 'default', 'E', 1 FROM texts
