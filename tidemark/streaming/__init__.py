"""Structured Streaming jobs over a landing folder of raw collector points.

Each job reads new Parquet files of the landing folder as they arrive, with
the explicit raw point schema, keeps its progress in a checkpoint folder and
can be stopped and restarted at any time without losing or repeating rows.
"""
