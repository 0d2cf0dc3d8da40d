"""Wallet anomaly model: robust scaling and an isolation forest, trained and applied on Spark."""
