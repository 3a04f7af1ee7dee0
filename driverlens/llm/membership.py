"""Pick out or remove the rows of a set of ids without shuffling the rows that cannot match.

Every id sets one bit of a bitmap of fixed size, which is all that is sent to
every task.  Only rows whose bit is set take part in the join that decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23  # bits of the bitmap: 1 MB, whatever the number of ids
_WORDS = SLOTS // 64


def _maybe_member(ids: DataFrame, column: str) -> Column:
    """True for every member of ``ids``, and for others as often as the share of set bits; never null."""
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    marks = ids.where(F.col(column).isNotNull()).select(word.alias("word"), bit.alias("bit")).groupBy("word")
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    words = ids.sparkSession.range(_WORDS).select(F.col("id").cast("int").alias("word")).join(marks, "word", "left")
    filled = F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    bitmap = words.agg(F.sort_array(F.collect_list(filled))["bits"].alias("bitmap"))
    found = F.call_function("shiftrightunsigned", F.get(bitmap.scalar(), word), bit)
    return F.col(column).isNotNull() & (found.bitwiseAND(F.lit(1)) == 1)


def likely_members(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` may be among ``ids``; a join on it must follow.  Nulls are left out."""
    return rows.where(_maybe_member(ids, column))


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is not among ``ids``; nulls stay.  ``ids`` should be a stored table."""
    maybe = _maybe_member(ids, column)
    checked = rows.where(maybe).join(ids.select(column), column, "left_anti").select(rows.columns)
    return rows.where(~maybe).unionByName(checked)
