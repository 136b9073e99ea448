-- Row and class counts per advertiser and whether it can be trained (config 1 features).
SELECT advertiser_acct_id, row_count, usable_rows, positives, negatives,
  CASE WHEN usable_rows < 10 THEN 'too_small'
       WHEN positives = 0 OR negatives = 0 THEN 'one_class' ELSE 'ok' END AS status
FROM (
  SELECT advertiser_acct_id, count(*) AS row_count,
    CAST(sum(CASE WHEN u THEN 1 ELSE 0 END) AS BIGINT) AS usable_rows,
    CAST(sum(CASE WHEN u AND label = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
    CAST(sum(CASE WHEN u AND label = 0.0 THEN 1 ELSE 0 END) AS BIGINT) AS negatives
  FROM (SELECT *, coalesce(f_hour IS NOT NULL AND f_bid IS NOT NULL AND f_android IS NOT NULL AND f_sessions_7d IS NOT NULL AND f_prior_installs IS NOT NULL AND f_ctr_30d IS NOT NULL AND label IN (0.0, 1.0), false) AS u FROM install_training)
  WHERE advertiser_acct_id IS NOT NULL
  GROUP BY advertiser_acct_id
)
