-- Log lines without an ad id and why.
SELECT line_id, reason FROM (
  SELECT line_id,
    CASE WHEN raw IS NULL THEN 'null_raw' WHEN NOT contains(raw, 'hpstream') THEN 'no_marker' ELSE 'no_ad_id' END AS reason,
    CASE WHEN raw IS NULL OR NOT contains(raw, 'hpstream') THEN CAST(-1 AS BIGINT)
       ELSE coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)hpstream-[^\n\r\x{85}\x{2028}\x{2029}]*-c([0-9]*)', 1)[-1] AS BIGINT), -1) END AS ad_id
  FROM ad_log_lines
) WHERE ad_id = -1
