"""Structured Streaming jobs that keep the order reports current as exports arrive.

Each feed is a folder that receives Parquet files.  A stream de-duplicates the
rows it needs (state in the checkpoint, so no row counts twice across restarts)
and appends them exactly once to a fact folder through Spark's file sink.  The
reports are then the batch operators of this package run over those facts, so
a late row is never dropped: it simply lands in the facts when it arrives.
"""
