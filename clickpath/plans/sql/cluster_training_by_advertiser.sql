-- Clustering by advertiser changes no row.
SELECT * FROM install_training
