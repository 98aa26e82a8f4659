"""Models for forecasting, risk scoring, clustering and trend estimation."""
