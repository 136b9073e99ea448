-- Training rows the trainer cannot use, with the first failing check.
SELECT row_id, reason FROM (
  SELECT row_id,
    CASE WHEN advertiser_acct_id IS NULL THEN 'null_advertiser'
         WHEN NOT (f_hour IS NOT NULL AND f_bid IS NOT NULL AND f_android IS NOT NULL AND f_sessions_7d IS NOT NULL AND f_prior_installs IS NOT NULL AND f_ctr_30d IS NOT NULL) THEN 'null_feature'
         WHEN label IS NULL OR label NOT IN (0.0, 1.0) THEN 'bad_label' END AS reason
  FROM install_training
) WHERE reason IS NOT NULL
