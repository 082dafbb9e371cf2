-- uses: period_opportunity_features, period_activity_features
SELECT o.*, {{each measures: $name}}
FROM period_opportunity_features o JOIN period_activity_features USING (account_id, period_no)
