"""Read-only data quality audits for deliveries, the lake and the warehouse."""
