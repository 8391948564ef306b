"""Models for risk adjustment, peer grouping and delivery anomaly detection."""
