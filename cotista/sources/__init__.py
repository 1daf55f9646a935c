"""Raw input readers: Parquet tables, landed archives, saved JSON responses and price quotes."""
