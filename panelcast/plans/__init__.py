"""Jobs over the panel tables: each takes (spark, data_root, ...) and returns a DataFrame."""
