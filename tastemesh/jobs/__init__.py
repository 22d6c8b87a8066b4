"""End-to-end jobs that read from input paths and write to output paths.

An input path is a text file, a directory or glob of text files, or a ``.parquet`` table of their lines.
``users`` is a DataFrame with a ``user_id`` column. Export output directories must not already exist.
"""
