-- Every spot priced under its order's first and latest entries, where valid. The gross-up is integer arithmetic.
-- uses: typed_rows, checked_entries
WITH full_rates AS (
    SELECT DISTINCT entry_id, rounded_gross AS exported_rate,
           (net_rate::DECIMAL(30, 6) * 1000000)::HUGEINT * 10000000000 AS net,
           ((1 - agency_fee) * 1000000)::HUGEINT AS kept,
           (sign(net) * ((2 * abs(net) + kept) // (2 * kept)))::DECIMAL(27, 0) * 0.0000000001 AS full_gross,
           net_rate
    FROM checked_entries JOIN net_rates USING (source_file)
    WHERE errors = '' AND NOT is_preset AND agency_fee > 0 AND rounded_gross > 0 AND net_rate IS NOT NULL
)
SELECT *,
       coalesce(full_gross, exported_rate)::DECIMAL(24, 10) AS gross_rate,
       if(gross_rate = 0, 'BNS', 'COM') AS spot_type,
       coalesce(gross_rate * agency_fee, 0)::DECIMAL(32, 16) AS broker_fees,
       if(billing_type = 'Calendar', air_date, date_trunc('month', date_trunc('week', air_date)::DATE + 6)::DATE) AS bill_month,
       date_trunc('month', bill_month)::DATE AS revenue_month
FROM typed_rows JOIN checked_entries USING (source_file) LEFT JOIN full_rates USING (entry_id, exported_rate)
WHERE drop_reason IS NULL AND errors = '' AND (age = 1 OR turn = 1)
