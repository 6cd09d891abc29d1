"""Streaming jobs that match their batch equivalents regardless of how late data arrives.

A watermark would drop late rows and buffer a hot key's backlog in a single task. These jobs
instead run the batch operators on each micro-batch plus only the history it can affect, and
revise the few results that late data invalidates.
"""
