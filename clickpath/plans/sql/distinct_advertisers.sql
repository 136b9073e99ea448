-- Advertiser ids of the training table, null included.
SELECT DISTINCT advertiser_acct_id FROM install_training
