-- Text inside the last bid=[...] on one line, '' unless both markers occur.
SELECT line_id,
  CASE WHEN raw IS NULL OR NOT (contains(raw, 'hpstream') AND contains(raw, 'bid')) THEN ''
       ELSE coalesce(regexp_extract_all(raw, '(?i)bid=\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]', 1)[-1], '') END AS bid
FROM ad_log_lines
