"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.session import new_run_dir

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder on the shared checkpoint storage and read it back.

    Cuts the lineage, so later jobs survive lost executors without repeating
    the work, and gives the planner the real size of the table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *replaced: str) -> Column:
    """All columns of ``df`` in one struct, but for those an operator is about to add.

    Keeps an operator's working columns apart from whatever the table holds.
    """
    taken = {name.lower() for name in replaced}
    return F.struct(*[column(c) for c in df.columns if c.lower() not in taken])


def column(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, LOWER)
