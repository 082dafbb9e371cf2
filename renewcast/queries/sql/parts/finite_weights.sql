-- The saved weights, with 0 for those that are not finite.
SELECT DISTINCT model_id, feature, if(isfinite(weight), weight, 0) AS weight,
       model_id = max(model_id) OVER () AS is_latest
FROM model_weights
