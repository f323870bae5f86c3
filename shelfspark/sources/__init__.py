"""Read and write tables on any Hadoop-compatible file system.

The format is inferred from the extension: ``.csv`` is CSV with a header, ``.json`` is JSON, and the
default is Parquet. A location can be a single file or a directory of part files.
"""
