"""Streaming file ingestion. Progress is tracked by the stream's checkpoint instead of a watermark.

Each load is a ``DataStreamWriter`` without a trigger: start it to run continuously, or pass it to
``run_available_now`` from a scheduler.
"""
