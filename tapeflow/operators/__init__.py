"""DataFrame-to-DataFrame operators: bars, quotes, speed, reports, ingest and exports."""
