-- Text after the last user-agent=[ up to ']' or the end, '' when absent.
SELECT line_id,
  CASE WHEN raw IS NULL THEN '' ELSE coalesce(regexp_extract_all(raw, '(?i)user-agent=\[([^\]]*)', 1)[-1], '') END AS user_agent
FROM ad_log_lines
