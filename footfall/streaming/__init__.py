"""Structured Streaming jobs that incrementally update tables as event files arrive.

Events must be counted no matter how late they arrive, so no job sets a watermark. Each table
converges to the result of a batch job over the same files, regardless of arrival order, batching
or restarts.
"""
