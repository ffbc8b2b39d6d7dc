"""Structured Streaming jobs that incrementally update stored results as files arrive.

The jobs never drop late data, so none uses a watermark. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
