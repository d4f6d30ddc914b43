"""Reading, ingesting, flattening and writing the input tables."""
