-- uses: placed_opportunities
SELECT opportunity_id, contact_id, account_id, stage, closed_flag, dropoff_stage,
       list_position([{{each stages: '$title'}}], dropoff_stage)::INT - 1 AS funnel_step
FROM placed_opportunities
