"""Descriptive reports on churn, churn history and booking behaviour."""
