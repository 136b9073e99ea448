-- Rows with every configured feature present, packed in config order.
SELECT row_id, advertiser_acct_id,
  [f_hour, f_bid, f_android, f_sessions_7d, f_prior_installs, f_ctr_30d] AS features, label
FROM install_training WHERE f_hour IS NOT NULL AND f_bid IS NOT NULL AND f_android IS NOT NULL AND f_sessions_7d IS NOT NULL AND f_prior_installs IS NOT NULL AND f_ctr_30d IS NOT NULL
