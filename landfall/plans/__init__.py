"""Jobs over a folder of stored tables, each a function of (spark, tables_dir)."""
