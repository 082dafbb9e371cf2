-- uses: prepare_opportunities
SELECT account_id, created,
       {{each sources: count(*) FILTER (lead_source = '$title') AS $name}},
       {{each stages: count(*) FILTER (dropoff_stage = '$title') AS $name}},
       count(*) AS oppty_count
FROM prepare_opportunities WHERE account_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL
