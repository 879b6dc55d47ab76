-- A stream of the whole trade table ends at the batch bars.
{{bars_1m}}
