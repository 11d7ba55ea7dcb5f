"""Batch jobs that take the data from downloaded files to the published model.

Each job takes a session, a ``source`` and the location to write to. Without a location it writes
to a new work folder, which suits trial runs.
"""
