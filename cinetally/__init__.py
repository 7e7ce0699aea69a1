"""cinetally: batch and streaming analytics for movie-rating documents and text corpora on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst plans, prunes and distributes the work.  I/O
lives at the edges, in :mod:`cinetally.sources`; end-to-end jobs that read
folders and write results live in :mod:`cinetally.plans`; continuously running
jobs live in :mod:`cinetally.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
