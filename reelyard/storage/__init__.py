"""Storage layouts and safe write utilities for output and intermediate tables."""
