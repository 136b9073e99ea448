-- Daily share of lines per shipping host that yield an ad id.
SELECT source_host, CAST(logged_at AS DATE) AS log_day, count(*) AS lines,
  CAST(sum(CASE WHEN ad_id <> -1 THEN 1 ELSE 0 END) AS BIGINT) AS parsed_lines,
  sum(CASE WHEN ad_id <> -1 THEN 1 ELSE 0 END) / count(*) AS parsed_share
FROM (SELECT source_host, logged_at, CASE WHEN raw IS NULL OR NOT contains(raw, 'hpstream') THEN CAST(-1 AS BIGINT)
       ELSE coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)hpstream-[^\n\r\x{85}\x{2028}\x{2029}]*-c([0-9]*)', 1)[-1] AS BIGINT), -1) END AS ad_id FROM ad_log_lines)
GROUP BY source_host, CAST(logged_at AS DATE)
