-- uses: billed_spots
WITH entries AS (
    SELECT market, gross_rate, date_trunc('month', air_date) <> revenue_month AS moved,
           unnest([true, false]) AS aired, unnest([date_trunc('month', air_date)::DATE, revenue_month]) AS month
    FROM billed_spots
    WHERE air_date IS NOT NULL
)
SELECT market, month AS revenue_month, sum(if(aired, gross_rate, 0)) AS aired_gross,
       sum(if(moved AND NOT aired, gross_rate, 0)) AS moved_in, sum(if(moved AND aired, gross_rate, 0)) AS moved_out,
       sum(if(aired, 0, gross_rate)) AS billed_gross
FROM entries
GROUP BY ALL
