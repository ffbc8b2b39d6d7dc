"""Intermediate results of the main analyses, each computed over the full catalogue.

Use these to debug a ranking: they show how lines were parsed, which rows passed each filter and
what their metrics were before the top-k limit.
"""
