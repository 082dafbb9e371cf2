-- uses: prepare_opportunities
SELECT opportunity_id, account_id, lead_source, dropoff_stage,
       list_position(sources, lead_source)::INT - 1 AS source_index,
       [(entry = lead_source)::INT FOR entry IN sources] AS source_flags,
       list_position(stages, dropoff_stage)::INT - 1 AS stage_index,
       [(entry = dropoff_stage)::INT FOR entry IN stages] AS stage_flags
FROM (SELECT *,
             (SELECT list_sort(list(DISTINCT lead_source)) FROM prepare_opportunities) AS sources,
             (SELECT list_sort(list(DISTINCT dropoff_stage)) FROM prepare_opportunities) AS stages
      FROM prepare_opportunities)
