-- One row per period and feature.
-- uses: model_datasets
SELECT * FROM model_datasets UNPIVOT (scaled_value FOR feature IN ({{each features: $name}}))
