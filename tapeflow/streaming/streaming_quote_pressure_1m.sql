-- A stream of the whole quote table ends at the batch quote pressure.
{{quote_pressure_1m}}
