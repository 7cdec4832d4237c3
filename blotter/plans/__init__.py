"""Named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the extracts as Parquet tables named after
them (``complaints.parquet`` and so on).  Jobs that save their result write a
fresh folder under the session's shared root and return the saved table.
"""
