"""Lightweight billing models for forecasting, regression, segmentation and anomaly detection."""
