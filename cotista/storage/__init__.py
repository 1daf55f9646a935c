"""Storage backends for published tables: folders with atomic commits, and SQL warehouses."""
