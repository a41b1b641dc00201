-- uses: ledger_rows
WITH RECURSIVE holdings AS (
    SELECT sheet_file, 'media' AS kind, media AS value FROM ledger_rows WHERE media <> ''
    UNION
    SELECT sheet_file, 'contract', contract FROM ledger_rows WHERE contract NOT IN ('', 'DEFAULT')
), links AS (
    SELECT DISTINCT a.sheet_file AS member, b.sheet_file AS neighbour
    FROM holdings a JOIN holdings b USING (kind, value)
), reach AS (
    SELECT DISTINCT sheet_file AS origin, sheet_file AS member FROM ledger_rows
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (member)
)
SELECT origin AS sheet_file, min(member) AS campaign, count(DISTINCT member) AS sheets, min(air_date) AS first_air,
       max(air_date) AS last_air, sum(gross_rate) AS campaign_gross
FROM reach JOIN ledger_rows ON ledger_rows.sheet_file = member
GROUP BY origin
