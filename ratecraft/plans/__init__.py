"""Named jobs. Each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that publish a
report or extract also write it and return what they wrote, read back."""
