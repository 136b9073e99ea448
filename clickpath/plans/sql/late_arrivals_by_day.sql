-- Distinct clicks per UTC click day and those that arrived on a later day.
WITH d AS (
  SELECT DISTINCT click_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS click_day,
    CAST(received_at AS DATE) AS received_day
  FROM ad_clicks WHERE ts_ms IS NOT NULL
)
SELECT click_day, count(*) AS clicks,
  CAST(sum(CASE WHEN received_day > click_day THEN 1 ELSE 0 END) AS BIGINT) AS late_clicks,
  sum(CASE WHEN received_day > click_day THEN 1 ELSE 0 END) / count(*) AS late_share
FROM d GROUP BY click_day
