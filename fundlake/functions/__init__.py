"""Native Spark column expressions for keys, numbers, dates and returns."""
