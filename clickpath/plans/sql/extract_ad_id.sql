-- Ad id after the last '-c' following 'hpstream-' on a line, -1 when absent.
SELECT line_id,
  CASE WHEN raw IS NULL OR NOT contains(raw, 'hpstream') THEN CAST(-1 AS BIGINT)
       ELSE coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)hpstream-[^\n\r\x{85}\x{2028}\x{2029}]*-c([0-9]*)', 1)[-1] AS BIGINT), -1) END AS ad_id
FROM ad_log_lines
