"""Models trained on warehouse data: factors, peer groups, forecasts and anomaly detection."""
