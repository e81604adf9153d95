"""Lightweight models for planning: forecasting, risk scoring, pattern discovery and imputation."""
