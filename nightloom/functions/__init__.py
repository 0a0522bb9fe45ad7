"""Column expressions for JSON parsing, type casting, epoch timestamps, reporting periods and join keys."""
