"""Analyses beyond the dashboard: performance and risk, investors, estimates and small models."""
