-- uses: ledger_rows
SELECT * EXCLUDE (rates),
       rates[(spots + 9) // 10] AS p10, rates[(spots + 1) // 2] AS p50, rates[(9 * spots + 9) // 10] AS p90
FROM (SELECT market, lang, length_s, count(*) AS spots, list_sort(list(gross_rate)) AS rates
      FROM ledger_rows
      WHERE gross_rate > 0
      GROUP BY ALL)
