-- uses: placed_opportunities
SELECT date_trunc('month', created)::DATE AS month_start, closed_flag, dropoff_stage, count(*) AS n_rows
FROM placed_opportunities GROUP BY ALL
