"""Generic DataFrame operators that take column names and contain no fund-specific logic."""
