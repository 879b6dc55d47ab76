-- Idle gate at the latest listing's time: whole seconds idle, eligible from 90 minutes on.
SELECT file_name, modification_time,
  floor((epoch_us((SELECT max(listed_at) FROM log_files)) - epoch_us(modification_time)) / 1000000.0)::BIGINT AS idle_seconds,
  epoch_us((SELECT max(listed_at) FROM log_files)) - epoch_us(modification_time) >= 5400000000::BIGINT AS eligible
FROM ({{log_catalog}}) AS c
