-- Those entries with the checks that they fail.
-- uses: resolved_entries
WITH rates AS (
    SELECT source_file, max(prices) AS prices
    FROM (SELECT source_file, rounded_gross, count(DISTINCT net_rate) AS prices
          FROM net_rates WHERE rounded_gross > 0 GROUP BY ALL)
    GROUP BY ALL
), staff AS (
    SELECT list_value FROM option_lists WHERE list_name = 'sales_person'
)
SELECT resolved_entries.*,
       concat_ws(',',
           if(is_preset OR sales_person IN (FROM staff), NULL, 'sales_person'),
           if(billing_type IN ('Calendar', 'Broadcast'), NULL, 'billing_type'),
           if(revenue_type IN ('Branded Content', 'Direct Response Sales', 'Internal Ad Sales', 'Paid Programming',
                               'Trade'), NULL, 'revenue_type'),
           if(agency_flag IN ('Agency', 'Non-Agency', 'Trade'), NULL, 'agency_flag'),
           if(agency_flag IS DISTINCT FROM 'Agency' OR agency_fee BETWEEN 0 AND 1, NULL, 'agency_fee'),
           if(affidavit IN ('Y', 'N'), NULL, 'affidavit'),
           if(contract <> '', NULL, 'contract'),
           if(NOT is_preset AND agency_fee > 0 AND (prices > 1 OR agency_fee = 1 AND prices > 0), 'net_rates', NULL)
       ) AS errors
FROM resolved_entries LEFT JOIN rates USING (source_file)
