-- uses: ledger_rows
WITH medians AS (
    SELECT market AS peer_market, length_s, list_sort(list(gross_rate))[(count(*) + 1) // 2] AS median_rate,
           count(*) AS peers
    FROM ledger_rows
    WHERE gross_rate > 0
    GROUP BY ALL
)
SELECT sheet_file, row_no, market, length_s, gross_rate, median_rate, peers,
       gross_rate::DOUBLE / median_rate::DOUBLE AS ratio
FROM ledger_rows JOIN medians USING (length_s)
WHERE market IS NOT DISTINCT FROM peer_market AND gross_rate > 0 AND peers >= 20
  AND (gross_rate > 5 * median_rate OR 5 * gross_rate < median_rate)
