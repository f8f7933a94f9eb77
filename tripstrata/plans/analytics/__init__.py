"""Exact and approximate reports on demand, revenue and travel."""
