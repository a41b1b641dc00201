-- uses: landed_spots
SELECT market, count(*) AS spots, count(DISTINCT source_file) AS order_count, sum(exported_rate) AS total_gross,
       (SELECT min(market_code) FROM market_map
        WHERE lower(regexp_replace(market_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            = lower(regexp_replace(market, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS suggested_code
FROM landed_spots
WHERE NOT EXISTS (FROM market_map WHERE nome2 IN (market_name, market_code))
GROUP BY market
