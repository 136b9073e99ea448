-- Count, mean, sample standard deviation, min and max of each feature per advertiser.
SELECT advertiser_acct_id, 'f_hour' AS feature, count(f_hour) AS n, avg(f_hour) AS mean, stddev_samp(f_hour) AS stddev, min(f_hour) AS min_value, max(f_hour) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
UNION ALL
SELECT advertiser_acct_id, 'f_bid' AS feature, count(f_bid) AS n, avg(f_bid) AS mean, stddev_samp(f_bid) AS stddev, min(f_bid) AS min_value, max(f_bid) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
UNION ALL
SELECT advertiser_acct_id, 'f_android' AS feature, count(f_android) AS n, avg(f_android) AS mean, stddev_samp(f_android) AS stddev, min(f_android) AS min_value, max(f_android) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
UNION ALL
SELECT advertiser_acct_id, 'f_sessions_7d' AS feature, count(f_sessions_7d) AS n, avg(f_sessions_7d) AS mean, stddev_samp(f_sessions_7d) AS stddev, min(f_sessions_7d) AS min_value, max(f_sessions_7d) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
UNION ALL
SELECT advertiser_acct_id, 'f_prior_installs' AS feature, count(f_prior_installs) AS n, avg(f_prior_installs) AS mean, stddev_samp(f_prior_installs) AS stddev, min(f_prior_installs) AS min_value, max(f_prior_installs) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
UNION ALL
SELECT advertiser_acct_id, 'f_ctr_30d' AS feature, count(f_ctr_30d) AS n, avg(f_ctr_30d) AS mean, stddev_samp(f_ctr_30d) AS stddev, min(f_ctr_30d) AS min_value, max(f_ctr_30d) AS max_value FROM install_training WHERE advertiser_acct_id IS NOT NULL GROUP BY advertiser_acct_id
