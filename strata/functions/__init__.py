"""Column expressions used by the cleaning and reporting steps."""
