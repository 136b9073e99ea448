-- The URL-info field carries the user agent.
SELECT line_id,
  CASE WHEN raw IS NULL THEN '' ELSE coalesce(regexp_extract_all(raw, '(?i)user-agent=\[([^\]]*)', 1)[-1], '') END AS url_info
FROM ad_log_lines
