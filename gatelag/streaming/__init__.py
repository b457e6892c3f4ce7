"""Structured Streaming jobs that process files as they are added to a table.

Each job checkpoints to its output folder. By default it processes the available files, stops
and returns its result; a rerun processes only new files. Given a trigger ``interval`` such as
``"1 minute"``, it keeps running instead.
"""
