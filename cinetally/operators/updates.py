"""Changes to the stored collection: rating events folded in, differences between two versions, one user's ratings erased."""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cinetally.functions.ratings import denoted_integer
from cinetally.operators.events import deciding_events
from cinetally.schemas import RATING_ENTRY
from cinetally.sources.movies import parse_movie_lines


def fold_events(movies: DataFrame, events: DataFrame) -> DataFrame:
    """The documents with each user's latest event on them in place of the user's stored ratings.

    An 'unrate' removes the ratings of its user, a 'rate' leaves one with its
    value.  Other entries keep their order, and the new ones follow by user id.
    Events of unknown movies are ignored.  Folding in the same events again
    changes nothing.

    Only documents with events are taken apart.  Their entries meet the
    events by movie and user, so a movie with very many ratings is spread
    over many tasks until its new array is put together.
    """
    decided = deciding_events(events).select("movie_id", "userId", "_d.op", "_d.rating")
    changed = decided.groupBy("movie_id").agg(F.lit(True).alias("_changed"))
    stored = (movies.join(changed, "movie_id", "left_semi").select("movie_id", F.posexplode("ratings").alias("_at", "_entry"))
              .withColumn("userId", F.col("_entry.userId")))
    kept = stored.join(decided.select("movie_id", "userId"), ["movie_id", "userId"], "left_anti").select(
        "movie_id", F.struct(F.lit(0).alias("added"), F.col("_at").alias("at"), F.lit("").alias("user"), F.col("_entry").alias("entry")).alias("_e"))
    entry = F.struct("userId", "rating").cast(RATING_ENTRY)
    added = decided.where("op = 'rate'").join(movies.select("movie_id"), "movie_id", "left_semi").select(
        "movie_id", F.struct(F.lit(1).alias("added"), F.lit(0).alias("at"), F.col("userId").alias("user"), entry.alias("entry")).alias("_e"))
    folded = kept.unionByName(added).groupBy("movie_id").agg(
        F.transform(F.sort_array(F.collect_list("_e")), lambda e: e["entry"]).alias("_new"))
    emptied = F.when(F.col("ratings").isNotNull(), F.array().cast(movies.schema["ratings"].dataType))
    ratings = F.when(F.col("_changed").isNull(), F.col("ratings")).otherwise(F.coalesce("_new", emptied))
    return (movies.join(changed, "movie_id", "left").join(folded, "movie_id", "left")
            .select("movie_id", "title", ratings.alias("ratings")))


def write_json_lines(movies: DataFrame, path: str) -> None:
    """Write one JSON object per document (_id, title, ratings) into a new folder; fails if ``path`` exists."""
    document = F.to_json(F.struct(F.col("movie_id").alias("_id"), "title", "ratings"))
    movies.select(document.alias("value")).write.mode("errorifexists").text(path)


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What ``after`` changes in the documents of ``before`` (both movie_id, title, ratings, an id once at most).

    One row per document of ``after`` that is new ('added') or has another
    title or other ratings ('changed'): both titles, and how many entries
    were added and removed.  Entries are compared as a multiset, null and NaN
    equal to themselves; their order doesn't matter.

    Each version adds or takes away one for every entry, and what remains of an entry is the
    difference, so the entries of a document needn't come together.
    """
    old = before.join(after.select("movie_id"), "movie_id", "left_semi")

    def entries(movies: DataFrame, count: int) -> DataFrame:
        return movies.select("movie_id", F.explode("ratings").alias("_e")).select(
            "movie_id", F.col("_e").isNull().alias("_null"), "_e.userId", "_e.rating", F.lit(count).alias("_n"))

    more = (entries(old, -1).unionByName(entries(after, 1)).groupBy("movie_id", "_null", "userId", "rating")
            .agg(F.sum("_n").alias("_n")).where("_n != 0").groupBy("movie_id")
            .agg(F.sum(F.greatest("_n", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("n_removed")))
    pairs = (after.select("movie_id", F.col("title").alias("title_after"))
             .join(old.select("movie_id", F.col("title").alias("title_before"), F.lit(True).alias("_known")), "movie_id", "left")
             .join(more, "movie_id", "left"))
    same_title = F.col("title_before").eqNullSafe(F.col("title_after"))
    return pairs.where(F.col("_known").isNull() | ~same_title | F.col("n_added").isNotNull()).select(
        "movie_id", F.when(F.col("_known").isNull(), "added").otherwise("changed").alias("change"), "title_before", "title_after",
        F.coalesce("n_added", F.lit(0)).cast("long").alias("n_added"), F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"))


def _is_users(user_id: Column, user: int) -> Column:
    return F.coalesce(denoted_integer(user_id) == user, F.lit(False))


def _users_entries(ratings: Column, user: int) -> Column:
    """For every entry whether it is the user's."""
    return F.transform(ratings, lambda e: _is_users(e["userId"], user))


_SPACE = re.compile(r"[ \t\r\n]*")
_VALUE = json.JSONDecoder(strict=False)


def _entry_spans(line: str) -> tuple[int, list[tuple[int, int]], int]:
    """Where the ``ratings`` array of a document begins, each of its entries begins and ends, and the array ends."""
    skip = lambda at: _SPACE.match(line, at).end()
    found, at = (0, [], 0), skip(skip(0) + 1)
    while line[at] != "}":
        key, at = scanstring(line, at + 1, False)
        at = skip(skip(at) + 1)
        if key == "ratings" and line[at] == "[":
            begin, spans, at = at, [], skip(at + 1)
            while line[at] != "]":
                end = _VALUE.raw_decode(line, at)[1]
                spans.append((at, end))
                at = skip(end)
                at = skip(at + 1) if line[at] == "," else at
            found = begin, spans, at
            at += 1
        else:
            at = _VALUE.raw_decode(line, at)[1]
        at = skip(at)
        at = skip(at + 1) if line[at] == "," else at
    return found


def without_entries(line: str, drop: list[bool]) -> str:
    """A JSON document without the marked entries of its ``ratings``; all other text stays as written."""
    begin, spans, end = _entry_spans(line)
    if len(spans) != len(drop):
        raise ValueError("the entries of a line were read in two ways")
    kept = [i for i, gone in enumerate(drop) if not gone]
    if not kept:
        return line[:begin + 1] + line[end:]
    between = [line[spans[i][0]:spans[i + 1][0]] for i in kept[:-1]]
    last = slice(*spans[kept[-1]])
    return line[:spans[0][0]] + "".join(between) + line[last] + line[spans[-1][1]:]


@pandas_udf(StringType())
def _without_entries(lines: pd.Series, drop: pd.Series) -> pd.Series:
    return pd.Series([without_entries(line, list(gone)) for line, gone in zip(lines, drop, strict=True)], dtype=object)


def erase_from_documents(movies: DataFrame, user: int) -> DataFrame:
    """The documents without the user's ratings, in whatever form the user id is written."""
    return movies.withColumn("ratings", F.filter("ratings", lambda e: ~_is_users(e["userId"], user)))


def erase_from_lines(lines: DataFrame, user: int) -> DataFrame:
    """Landing lines without the user's ratings; rejected lines and all other text stay as they are."""
    parsed = parse_movie_lines(lines).withColumn("_drop", F.when(F.col("accepted"), _users_entries(F.col("doc.ratings"), user)))
    affected = F.coalesce(F.array_contains("_drop", True), F.lit(False))
    # Python sees the affected lines only.
    marked = parsed.select(*lines.columns, "_drop", affected.alias("_affected"))
    erased = marked.where("_affected").withColumn("value", _without_entries("value", "_drop"))
    return marked.where("NOT _affected").select(*lines.columns).unionByName(erased.select(*lines.columns))


def erase_from_events(events: DataFrame, user: int) -> DataFrame:
    """The events of all other users."""
    return events.where(~_is_users(F.col("userId"), user))


def count_users_ratings(movies: DataFrame, lines: DataFrame, events: DataFrame, user: int) -> DataFrame:
    """Per table the number of ratings that are the user's (n_removed) and of all others (n_kept)."""
    def counted(name: str, rows: DataFrame, own: Column, every: Column) -> DataFrame:
        zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        return rows.select(own.alias("own"), every.alias("every")).agg(zero("own").alias("n_removed"), zero("every").alias("_every")).select(
            F.lit(name).alias("table_name"), "n_removed", (F.col("_every") - F.col("n_removed")).alias("n_kept"))

    own = lambda ratings: F.size(F.filter(_users_entries(ratings, user), lambda mine: mine))
    doc = F.col("doc.ratings")
    return (counted("movie_docs", movies.where("ratings IS NOT NULL"), own(F.col("ratings")), F.size("ratings"))
            .unionByName(counted("movie_lines", parse_movie_lines(lines).where("accepted"), own(doc), F.size(doc)))
            .unionByName(counted("rating_events", events, _is_users(F.col("userId"), user).cast("int"), F.lit(1))))
