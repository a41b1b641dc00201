-- Every entry's eight terms. Age 1 is an order's latest entry, and turn 1 its first.
WITH chosen AS (
    SELECT o.source_file, o.entry_id, o.batch_id, o.entered_at,
           batch_mode IS NOT DISTINCT FROM 'preset' AS is_preset,
           CASE WHEN batch_mode = 'preset'
                THEN ['House', 'Broadcast', 'Direct Response Sales', 'Agency', '0.15', 'Y']
                WHEN batch_mode IN ('shared', 'mixed')
                THEN [b.sales_person, b.billing_type, b.revenue_type, b.agency_flag, b.agency_fee::TEXT, b.affidavit]
                ELSE [o.sales_person, o.billing_type, o.revenue_type, o.agency_flag, o.agency_fee::TEXT, o.affidavit]
           END AS terms,
           if(batch_mode = 'shared', b.estimate, o.estimate) AS estimate,
           CASE batch_mode WHEN 'shared' THEN b.contract
                           WHEN 'preset' THEN coalesce(o.contract, 'DEFAULT') ELSE o.contract END AS contract
    FROM order_terms o LEFT JOIN batch_settings b USING (batch_id)
)
SELECT source_file, entry_id, batch_id, entered_at, is_preset,
       terms[1] AS sales_person, terms[2] AS billing_type, terms[3] AS revenue_type, terms[4] AS agency_flag,
       if(terms[4] = 'Agency', terms[5]::DECIMAL(7, 6), NULL) AS agency_fee,
       terms[6] AS affidavit,
       coalesce(regexp_replace(estimate, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS estimate,
       regexp_replace(contract, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS contract,
       row_number() OVER (PARTITION BY source_file ORDER BY entered_at DESC, entry_id DESC) AS age,
       row_number() OVER (PARTITION BY source_file ORDER BY entered_at, entry_id) AS turn
FROM chosen
