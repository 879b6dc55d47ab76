-- Captured events: details with each CR and LF as a space.
SELECT utc_now, event, translate(details, chr(13) || chr(10), '  ') AS details FROM session_events
