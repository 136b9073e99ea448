-- One row per conversion id: the first-arrived copy, carrying the earliest arrival time.
SELECT conversion_id, ts_ms, ip, ad_id, user_agent, app_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY received_at, ts_ms NULLS FIRST,
    ip NULLS FIRST, ad_id NULLS FIRST, user_agent NULLS FIRST, app_id NULLS FIRST) AS first_arrival
  FROM ad_conversions
) WHERE first_arrival = 1
