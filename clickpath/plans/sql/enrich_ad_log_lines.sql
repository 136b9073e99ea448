-- Every log line with its typed fields.
SELECT line_id, logged_at, source_host, client_ip,
  CASE WHEN raw IS NULL OR NOT contains(raw, 'hpstream') THEN CAST(-1 AS BIGINT)
       ELSE coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)hpstream-[^\n\r\x{85}\x{2028}\x{2029}]*-c([0-9]*)', 1)[-1] AS BIGINT), -1) END AS ad_id,
  CASE WHEN raw IS NULL OR NOT (contains(raw, 'hpstream') AND contains(raw, 'bid')) THEN ''
       ELSE coalesce(regexp_extract_all(raw, '(?i)bid=\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]', 1)[-1], '') END AS bid,
  CASE WHEN raw IS NULL THEN '' ELSE coalesce(regexp_extract_all(raw, '(?i)user-agent=\[([^\]]*)', 1)[-1], '') END AS user_agent,
  CASE WHEN raw IS NULL THEN '' ELSE coalesce(regexp_extract_all(raw, '(?i)user-agent=\[([^\]]*)', 1)[-1], '') END AS url_info,
  coalesce(regexp_full_match(client_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}'), false) AS is_ipv4
FROM ad_log_lines
