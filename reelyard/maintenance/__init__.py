"""Restart-safe incremental updates to stored tables from deliveries and the ratings feed."""
