"""Streaming jobs that incrementally update stored tables.

Each job processes the data added to its ``source`` since its last run with the same ``root``, then
stops and returns its table. Pass a trigger interval as ``every``, such as ``"1 minute"``, to keep
it running instead. Watermarks are not used because lines can arrive weeks late and must all count.
"""
