-- A stream of all raw lines ends at the batch parse of the trade logs.
{{raw_ticks_parse}}
