"""Models for prediction, forecasting, clustering and anomaly detection."""
