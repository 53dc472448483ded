"""Structured Streaming loads.

Each load is returned as a ``DataStreamWriter`` with its sink and checkpoint configured, leaving the
trigger to the caller: ``feeds.run`` keeps the query running, while ``feeds.process_available``
stops once all available data has been processed.
"""
