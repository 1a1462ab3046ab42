"""Named jobs over a folder of market tables: each takes (spark, base_dir) and returns a DataFrame."""
