-- The periods of the deals after all updates.
-- uses: deal_upsert
WITH deals AS (SELECT * FROM deal_upsert)
SELECT * FROM {{query prepare_periods}}
