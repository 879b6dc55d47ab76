-- Capture logs of the earliest listing, with symbol key, session, session start and kind from the name.
SELECT file_name,
  regexp_extract(file_name, '^feedlog__(.+)__([0-9]{8}_[0-9]{6})__(ticks_simple|quotes|events)\.csv$', 1) AS symbol_key,
  regexp_extract(file_name, '^feedlog__(.+)__([0-9]{8}_[0-9]{6})__(ticks_simple|quotes|events)\.csv$', 2) AS session,
  strptime(regexp_extract(file_name, '^feedlog__(.+)__([0-9]{8}_[0-9]{6})__(ticks_simple|quotes|events)\.csv$', 2), '%Y%m%d_%H%M%S') AS session_start,
  regexp_extract(file_name, '^feedlog__(.+)__([0-9]{8}_[0-9]{6})__(ticks_simple|quotes|events)\.csv$', 3) AS kind,
  length, modification_time
FROM ({{earliest_listing}}) AS f
WHERE regexp_matches(file_name, '^feedlog__(.+)__([0-9]{8}_[0-9]{6})__(ticks_simple|quotes|events)\.csv$')
