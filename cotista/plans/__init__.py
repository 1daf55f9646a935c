"""Pure DataFrame transformations for the warehouse: silver, star schema, marts and reports."""
