"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# One rating entry as stored: the user id is text so that every written form
# of an id ("10", "010", "10.0") survives; the rating is a double.
RATING_ENTRY = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

# A stored movie document: ratings are embedded, so no job needs a join.
MOVIE_DOCS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ratings", T.ArrayType(RATING_ENTRY)),
])

# How a JSON Lines movie document is read before typing.  Every leaf is a
# string: a string leaf keeps a JSON number exactly as written and takes
# quoted numbers ("4.5", "10") without marking the record corrupt.
RAW_MOVIE_JSON = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ratings", T.ArrayType(T.StructType([
        T.StructField("userId", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

# One physical line of a landing file.
LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("movie_id", T.StringType(), False),
    T.StructField("userId", T.StringType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("op", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("ingest_time", T.TimestampType(), False),
])
