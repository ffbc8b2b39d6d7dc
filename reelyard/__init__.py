"""Reelyard: Spark jobs to load, validate, analyse and maintain a film and television catalogue."""

__version__ = "0.1.0"
