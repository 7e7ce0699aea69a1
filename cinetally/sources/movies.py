"""JSON Lines movie documents: parse once, split accepted documents from rejects.

A line is accepted when it starts with one strict JSON object (double-quoted
names and strings, no trailing commas, no NaN or Infinity literals, no leading
zeros) whose ``ratings`` member is an array of objects or nulls.  Text after
the object's closing brace is ignored.  Everything else is rejected, and the
job goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.schemas import RATING_ENTRY, RAW_MOVIE_JSON

# Strict JSON: every lenient Jackson feature that Spark can switch on stays off.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_RATINGS_RAW = T.StructType([
    T.StructField("ratings", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])
_RATINGS_ARRAY = T.StructType([
    T.StructField("ratings", T.ArrayType(T.StringType())),
    T.StructField("_corrupt_record", T.StringType()),
])

# Number texts that only a Java parser takes: a type suffix ('4.5f') or a hexadecimal form ('0x1p3').
_JAVA_ONLY_NUMBER = r"[0-9.][fFdD]\s*$|0[xX]"


def parse_movie_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``doc`` (the parsed raw document) and ``accepted`` to every line.

    The parse is wrapped in a generator so that it runs once per line even
    when later filters and projections read several of its fields.
    """
    parsed = F.from_json(F.col(value_col), RAW_MOVIE_JSON, STRICT_JSON)
    with_doc = lines.select("*", F.inline(F.array(F.struct(parsed.alias("doc")))))
    doc = F.col("doc")
    accepted = doc.isNotNull() & doc["_corrupt_record"].isNull() & doc["ratings"].isNotNull()
    return with_doc.withColumn("accepted", accepted)


def _typed_entry(e: Column) -> Column:
    rating = F.when(~e["rating"].rlike(_JAVA_ONLY_NUMBER), e["rating"].try_cast("double"))
    typed = F.struct(e["userId"].alias("userId"), rating.alias("rating"))
    return F.when(e.isNull(), F.lit(None).cast(RATING_ENTRY)).otherwise(typed)


def typed_document_columns() -> list[Column]:
    """``movie_id``, ``title`` and typed ``ratings`` from a parsed ``doc``.

    Ids and titles keep their text; a rating is a JSON number or a string
    that reads as a number ('4.5', 'NaN'), otherwise null.  Null entries stay.
    """
    doc = F.col("doc")
    return [
        doc["_id"].alias("movie_id"),
        doc["title"].alias("title"),
        F.transform(doc["ratings"], _typed_entry).alias("ratings"),
    ]


def read_movies(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                value_col: str = "value", observation: Observation | str | None = None) -> DataFrame:
    """Accepted lines as nested movie documents: ``keep`` columns, movie_id, title, ratings.

    With ``observation`` the numbers of read and rejected lines are recorded
    during whatever action runs the plan, without a second pass.  A stream
    takes a name instead, under which its progress reports give both numbers.
    """
    parsed = parse_movie_lines(lines, value_col)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("lines"),
                                F.count_if(~F.col("accepted")).alias("rejected"))
    return parsed.where("accepted").select(*keep, *typed_document_columns())


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The input rows, unchanged, whose line is not an accepted movie document."""
    return parse_movie_lines(lines, value_col).where(~F.col("accepted")).select(*lines.columns)


def rejection_reason(value: Column) -> Column:
    """Why a rejected line could not be read; the first reason that applies.

    ``blank``, ``not_json`` (no complete strict JSON value at the start),
    ``not_object``, ``ratings_missing`` (absent or null), ``ratings_not_array``,
    ``ratings_bad_entry`` (an element that is neither an object nor null).
    Meant for rejected lines only; it parses them again.
    """
    as_object, with_array = (F.from_json(value, schema, STRICT_JSON) for schema in (_RATINGS_RAW, _RATINGS_ARRAY))
    is_object = as_object.isNotNull() & as_object["_corrupt_record"].isNull()
    return (F.when(value.rlike(r"^[ \t]*$"), "blank")
            .when(~is_object & F.try_parse_json(value).isNull(), "not_json")
            .when(~is_object, "not_object")
            .when(as_object["ratings"].isNull(), "ratings_missing")
            .when(with_array["_corrupt_record"].isNotNull(), "ratings_not_array")
            .otherwise("ratings_bad_entry"))


def rejected_line_reasons(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``line_id`` and ``reason`` for every rejected line, for quarantine triage."""
    rejected = rejected_lines(lines, value_col)
    return rejected.select("line_id", rejection_reason(F.col(value_col)).alias("reason"))
