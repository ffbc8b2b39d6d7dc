"""Tests for the corpus tools. All text, personal data and credentials in them are synthetic."""
