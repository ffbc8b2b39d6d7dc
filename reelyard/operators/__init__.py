"""Generic DataFrame operators that stay exact and distributed under heavy key skew."""
