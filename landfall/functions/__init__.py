"""Expression helpers that take and return Columns."""
