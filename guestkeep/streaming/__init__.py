"""Structured Streaming jobs over file sources.

Late data is never dropped, so no job sets a watermark. Each job's result depends only on the rows received so far,
regardless of arrival order, micro-batch boundaries or restarts.
"""
