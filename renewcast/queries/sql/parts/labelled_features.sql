-- The feature table with the label of each known outcome.
-- uses: feature_table
SELECT *, CASE status WHEN 'Renewal' THEN 1 WHEN 'expired, with 3 months grace period' THEN 0 END AS label
FROM feature_table
