"""Batch analyses, implemented as DataFrame transformations.

IDs and genres are never normalized, and strings are sorted by code point. Any input may contain
duplicate keys, so each analysis documents whether duplicates are counted or ignored.
"""
