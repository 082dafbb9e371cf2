-- The feature table from that usage alone.
-- uses: past_activity
WITH activity AS (SELECT * FROM past_activity)
SELECT * FROM {{query feature_table}}
