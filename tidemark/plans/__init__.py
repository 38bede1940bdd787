"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir)`` returning a lazy DataFrame.  The
tables are read from ``data_dir`` as ``<name>.parquet``; jobs that write (the
point store, quarantine, exports) put their tables in a fresh folder under
the session's shared folder (see ``tidemark.context``).
"""
