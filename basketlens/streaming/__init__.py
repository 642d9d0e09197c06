"""Structured Streaming jobs that keep the RFM and churn-rate tables current."""
