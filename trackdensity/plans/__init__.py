"""Table-level jobs taking (spark, data_dir), and the end-to-end stages."""
