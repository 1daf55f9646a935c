"""Data quality checks that report what the warehouse drops, defaults or double-counts, and why."""
