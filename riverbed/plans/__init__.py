"""Whole jobs over named tables.  Each public function takes (spark, data_dir, ...) and
returns a DataFrame; ``data_dir`` holds one Parquet table per name."""
