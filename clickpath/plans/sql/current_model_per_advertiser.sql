-- Latest 'ok' model per advertiser (ties to the larger model id) and its version count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_acct_id ORDER BY trained_at DESC, model_id DESC) AS rn
  FROM lr_models WHERE status = 'ok'
),
v AS (SELECT advertiser_acct_id, count(*) AS versions FROM lr_models GROUP BY advertiser_acct_id)
SELECT r.advertiser_acct_id, r.model_id, r.trained_at, r.feature_names, r.intercept, r.coefficients, v.versions
FROM ranked r JOIN v USING (advertiser_acct_id) WHERE r.rn = 1
