-- Files per ingest status.
SELECT status, count(*)::BIGINT AS files FROM ({{log_ingest}}) AS s GROUP BY status
