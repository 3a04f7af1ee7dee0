"""Column-set operators whose output columns depend on the data.

Each one is a *fit* step - a single aggregate whose small result decides
the columns - followed by a lazy *apply* step, so the table is profiled in
one pass however many columns it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def null_counts(df: DataFrame) -> dict[str, int]:
    """Null count of every column, from one aggregate."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return {c: int(row[f"c{i}"]) for i, c in enumerate(df.columns)}


def incomplete_column_report(df: DataFrame) -> DataFrame:
    """(column_name, null_count, dropped): a column holding any null is dropped."""
    counts = null_counts(df)
    rows = [(c, n, n > 0) for c, n in counts.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, null_count bigint, dropped boolean")


def drop_incomplete_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop every column holding at least one null; return the table and the dropped names."""
    counts = null_counts(df)
    dropped = [c for c, n in counts.items() if n > 0]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped]), dropped


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row."""
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if row[f"c{i}"] > 0])


def one_hot_levels(df: DataFrame, col: str = "state", prefix: str | None = None) -> DataFrame:
    """Levels of ``col`` in code-point order with their position, column name and row count."""
    prefix = f"{col}_" if prefix is None else prefix
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("level")).agg(F.count("*").alias("rows"))
    # The window runs over distinct levels only, one row per category.
    w = Window.orderBy("level")
    return counts.select(
        "level",
        F.concat(F.lit(prefix), F.col("level")).alias("column_name"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "rows",
    )


def unique_names(labels: Iterable[str], name: Callable[[str], str] = str) -> dict[str, str]:
    """A column name for each label: what ``name`` makes of it, with a number where that is taken.

    Spark and Parquet take names that differ only in case as one, so the case
    does not make a name unique.
    """
    names, taken = {}, set()
    for label in labels:
        tries = chain([name(label)], (f"{name(label)}_{i}" for i in count(2)))
        names[label] = next(n for n in tries if n.lower() not in taken)
        taken.add(names[label].lower())
    return names


def one_hot(df: DataFrame, col: str = "state", levels: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Replace ``col`` by one boolean column per level; a null sets all false; no level is dropped.

    Levels that differ only in case get a number at the end of their column's name (``unique_names``).
    """
    prefix = f"{col}_" if prefix is None else prefix
    if levels is None:
        found = df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()
        levels = [r[0] for r in found]
    names = unique_names(levels, lambda level: prefix + level)
    flags = [F.coalesce(F.col(col) == F.lit(v), F.lit(False)).alias(name) for v, name in names.items()]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != col], *flags)


def exact_medians(df: DataFrame, cols: list[str], buckets: int = 4096, weight: str | None = None) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (mean of the two middle values when even).

    ``weight`` names a column that says how many equal rows a row stands for.

    The range that holds the middle value is cut into equal buckets, whose
    counts tell in which one it lies, until its bucket holds a single value.
    So no task gathers a column's values, and every pass returns ``buckets``
    rows a column at most.  Values must be finite; ``df`` is read several times.
    """
    names = [f"v{i}" for i in range(len(cols))]
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(v) for c, v in zip(cols, names, strict=True)], (F.col(weight) if weight else F.lit(1)).alias("rows"))
    rows_where = lambda known: F.coalesce(F.sum(F.when(known, F.col("rows"))), F.lit(0))
    ends = values.agg(*[F.struct(rows_where(F.col(v).isNotNull()), F.min(v), F.max(v)) for v in names]).first()
    # per column: the range of the middle value (the lower of two), and its place among the range's values
    ranges = {v: (low, high, (count - 1) // 2) for v, (count, low, high) in zip(names, ends, strict=True) if count}
    while wide := {v: r for v, r in ranges.items() if r[0] < r[1]}:
        cells = []
        for v, (low, high, _) in wide.items():
            scale = 1.0 if high - low < float("inf") else 0.5
            share = (F.col(v) * scale - low * scale) / (high * scale - low * scale)
            bucket = F.least((share * buckets).cast("int"), F.lit(buckets - 1))
            cells.append(F.struct(F.lit(v).alias("column"), F.when(F.col(v).between(low, high), bucket).alias("bucket"), F.col(v).alias("value")))
        counted = values.select("rows", F.inline(F.array(*cells))).where("bucket is not null").groupBy("column", "bucket")
        for v, _, count, low, high in sorted(counted.agg(F.sum("rows"), F.min("value"), F.max("value")).collect()):
            place = wide[v][2]
            if 0 <= place < count:
                ranges[v] = low, high, place
            wide[v] = (None, None, place - count)
    # the upper middle value is the same one, or the next larger
    middles = {v: r[0] for v, r in ranges.items()}
    after = [F.struct(rows_where(F.col(v) <= m), F.min(F.when(F.col(v) > m, F.col(v)))) for v, m in middles.items()]
    above = dict(zip(middles, values.agg(*after).first(), strict=True)) if middles else {}
    medians: dict[str, float | None] = dict.fromkeys(cols)
    for c, v, (count, *_) in zip(cols, names, ends, strict=True):
        if count:
            upto, larger = above[v]
            medians[c] = middles[v] if upto > count // 2 else middles[v] / 2 + larger / 2
    return medians


def impute_median(df: DataFrame, cols: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fill each column's nulls with its exact median (computed here unless given)."""
    medians = exact_medians(df, cols) if medians is None else medians
    out = []
    for c in df.columns:
        if c in cols and medians.get(c) is not None:
            out.append(F.coalesce(F.col(f"`{c}`"), F.lit(medians[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def numeric_candidates(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Numeric or boolean columns with at least two distinct non-null values; none left is an error."""
    cols = numeric_columns(df, exclude)
    if not cols:
        raise ValueError("no numeric candidate column")
    exprs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        exprs.append((F.min(v) < F.max(v)).alias(f"v{i}"))
    row = df.agg(*exprs).first()
    kept = [c for i, c in enumerate(cols) if row[f"v{i}"]]
    if not kept:
        raise ValueError("no numeric candidate column with two distinct values")
    return kept


def resolve_target(df: DataFrame, target_col: str | None = None, fallbacks: tuple[str, ...] = ("nps", "target")) -> tuple[DataFrame, str]:
    """The target column: the given one, else the first fallback present; cast to double, rows without one dropped."""
    candidates = [target_col] if target_col else list(fallbacks)
    name = next((c for c in candidates if c in df.columns), None)
    if name is None:
        raise ValueError(f"target column missing: tried {candidates}")
    typed = df.withColumn(name, F.col(f"`{name}`").try_cast("double"))
    return typed.where(F.col(f"`{name}`").isNotNull()), name
