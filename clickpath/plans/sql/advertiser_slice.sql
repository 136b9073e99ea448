-- Training rows of the advertiser with the most rows (ties to the lowest id).
SELECT * FROM install_training
WHERE advertiser_acct_id = (
  SELECT advertiser_acct_id FROM install_training WHERE advertiser_acct_id IS NOT NULL
  GROUP BY advertiser_acct_id ORDER BY count(*) DESC, advertiser_acct_id LIMIT 1
)
