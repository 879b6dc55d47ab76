-- The minute table of everything both streams delivered.
{{sequential_dataset}}
