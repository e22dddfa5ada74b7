"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.session import run_folder

# The six ASCII white-space characters, as the inside of a character class.
BLANKS = r"\x20\x09-\x0D"
# A word is a longest run of anything else.
WORD = rf"[^{BLANKS}]+"


def named(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(frame: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of the frame has that name."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not a
    repetition of what made it. The table also has a known size, so Spark
    broadcasts it only when it is small and can split its skewed partitions.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
