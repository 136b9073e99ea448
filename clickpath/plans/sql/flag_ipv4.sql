-- Valid dotted-quad IPv4 client addresses.
SELECT line_id, client_ip,
  coalesce(regexp_full_match(client_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}'), false) AS is_ipv4
FROM ad_log_lines
