-- Every distinct combination of each config's grid lists.
SELECT DISTINCT config_id, m AS max_iter, r AS reg_param, a AS elastic_net_param
FROM model_configs,
  unnest(configuration.maxIterations) AS t1(m),
  unnest(configuration.regParameters) AS t2(r),
  unnest(configuration.elasticNetParameters) AS t3(a)
