"""Structured Streaming versions of the order-summary, branch-sales, stock and facts jobs.

Each job reads exports as they land in a folder (a file stream with a file-name glob),
keeps its progress in a checkpoint folder and can be stopped and restarted at any point.
Sums and newest rows need no running state: ``partsflow.streaming.partial_log`` keeps what
each micro-batch contributes and merges it when the table is read.
"""
