-- Advertisers with training rows but no 'ok' model.
SELECT t.advertiser_acct_id, t.row_count, CAST(coalesce(f.failed, 0) AS BIGINT) AS failed_models
FROM (SELECT advertiser_acct_id, count(*) AS row_count FROM install_training
      WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id) t
LEFT JOIN (SELECT advertiser_acct_id, count(*) AS failed FROM lr_models WHERE status = 'failed'
           GROUP BY advertiser_acct_id) f USING (advertiser_acct_id)
WHERE t.advertiser_acct_id NOT IN (SELECT advertiser_acct_id FROM lr_models WHERE status = 'ok')
