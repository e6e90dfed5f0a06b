"""Jobs and reports over a folder of listing tables; each takes (spark, data_dir)."""
