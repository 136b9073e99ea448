-- Training rows scored by their advertiser's current model.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY trained_at DESC, model_id DESC) AS rn
    FROM lr_models WHERE status = 'ok'
  ) WHERE rn = 1
),
terms AS (
  SELECT t.row_id, t.advertiser_acct_id, c.model_id, c.intercept, i,
    c.coefficients[i] * CASE c.feature_names[i]
      WHEN 'f_hour' THEN t.f_hour WHEN 'f_bid' THEN t.f_bid WHEN 'f_android' THEN t.f_android
      WHEN 'f_sessions_7d' THEN t.f_sessions_7d WHEN 'f_prior_installs' THEN t.f_prior_installs
      WHEN 'f_ctr_30d' THEN t.f_ctr_30d END AS term,
    t.rowid_ AS rid
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM install_training) t
  JOIN cur c ON t.advertiser_acct_id = c.advertiser_acct_id,
  range(1, len(c.feature_names) + 1) AS r(i)
),
m AS (
  SELECT rid, any_value(row_id) AS row_id, any_value(advertiser_acct_id) AS advertiser_acct_id,
    any_value(model_id) AS model_id,
    CASE WHEN count(term) = count(*) THEN any_value(intercept) + sum(term) END AS margin
  FROM terms GROUP BY rid
)
SELECT row_id, advertiser_acct_id, model_id, margin,
  1 / (1 + exp(-margin)) AS probability,
  CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM m
