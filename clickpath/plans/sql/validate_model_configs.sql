-- Problems of each model config against the training table's columns.
WITH c AS (
  SELECT *, (SELECT list(column_name) FROM (DESCRIBE install_training)) AS names FROM model_configs
),
p AS (
  SELECT c.config_id,
    list_concat(
      list_transform(list_filter(c.features, lambda f: NOT list_contains(c.names, f)), lambda f: 'missing_feature:' || f),
      list_filter([
        CASE WHEN NOT list_contains(c.names, c.label) THEN 'missing_label' END,
        CASE WHEN c.configuration.maxIterations IS NULL OR len(c.configuration.maxIterations) = 0 THEN 'empty_grid:maxIterations' END,
        CASE WHEN c.configuration.regParameters IS NULL OR len(c.configuration.regParameters) = 0 THEN 'empty_grid:regParameters' END,
        CASE WHEN c.configuration.elasticNetParameters IS NULL OR len(c.configuration.elasticNetParameters) = 0 THEN 'empty_grid:elasticNetParameters' END,
        CASE WHEN c.configuration.numsFolds IS NULL OR c.configuration.numsFolds < 2 THEN 'bad_folds' END,
        CASE WHEN coalesce(list_bool_or(list_transform(c.configuration.regParameters, lambda x: x < 0)), false) THEN 'bad_value:regParameters' END,
        CASE WHEN coalesce(list_bool_or(list_transform(c.configuration.elasticNetParameters, lambda x: x < 0 OR x > 1)), false) THEN 'bad_value:elasticNetParameters' END
      ], lambda x: x IS NOT NULL)
    ) AS problems
  FROM c
)
SELECT config_id, list_sort(problems) AS problems, len(problems) = 0 AS valid FROM p
