"""End-to-end jobs: read a table folder or input path, run operators, return or write the result.

Functions taking ``(spark, tables_dir)`` read the Parquet tables kept in
``tables_dir`` (``movie_docs``, ``movie_lines``, ``corpus_lines``,
``rating_events``) and return a lazy DataFrame.  Functions named ``*_job``
take input and output paths and write files.
"""
