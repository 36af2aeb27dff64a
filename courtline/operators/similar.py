"""Pairs of short texts within a small edit distance, found without comparing all pairs.

Two texts within distance k meet in a text that is left of both after deleting up to k characters. So
the texts are joined on their deletion variants. Long texts have too many of those. They are
joined on pieces instead: one of the k + 1 pieces of a text stands unchanged in any text within distance k, moved by k at most.
Candidates are then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG = 32  # characters from which pieces are used


def deletion_variants(text: Column, most: int) -> Column:
    """Every text left after deleting up to ``most`` characters."""
    def shorter(x: Column) -> Column:
        return F.when(F.length(x) > 0, F.transform(F.sequence(F.lit(1), F.length(x)),
                                                   lambda i: F.concat(x.substr(F.lit(1), i - 1), F.substr(x, i + 1)))).otherwise(F.array().cast("array<string>"))

    held = F.array(text)
    for _ in range(most):
        held = F.array_union(held, F.flatten(F.transform(held, shorter)))
    return held


def _piece(length: Column, i: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a text of ``length`` characters."""
    start = F.floor(length * i / pieces)
    return start.cast("int"), (F.floor(length * (i + 1) / pieces) - start).cast("int")


def own_pieces(text: Column, most: int) -> list[Column]:
    length = F.length(text)
    parts = [(i, *_piece(length, i, most + 1)) for i in range(most + 1)]
    return [F.xxhash64(length, F.lit(i), text.substr(start + 1, size)) for i, start, size in parts]


def possible_pieces(text: Column, most: int) -> list[Column]:
    """Pieces that a text within distance ``most`` can have, for each of its possible lengths."""
    found = []
    for more in range(-most, most + 1):
        length = F.length(text) + more
        for i in range(most + 1):
            start, size = _piece(length, i, most + 1)
            found += [F.xxhash64(length, F.lit(i), text.substr(F.greatest(start + moved, F.lit(0)) + 1, size)) for moved in range(-most, most + 1)]
    return found


def similar_texts(left: DataFrame, right: DataFrame, most: int = 2) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` (one column each) within edit distance ``most``.

    Returns ``left``, ``right`` and ``distance``: the characters to insert, delete or replace. NULLs have no pair, repeated texts count once.
    """
    def keyed(texts: DataFrame, name: str, pieces) -> DataFrame:
        # A name has hundreds of variants: few megabytes of texts are work for every core.
        rows = texts.toDF(name).dropna().repartition(4 * texts.sparkSession.sparkContext.defaultParallelism, name).distinct()
        text = F.col(name)
        variants = F.when(F.length(text) < LONG + most, F.transform(deletion_variants(text, most), lambda x: F.xxhash64(x)))
        parts = F.when(F.length(text) >= LONG, F.array_distinct(F.array(*pieces(text, most))))
        empty = F.array().cast("array<bigint>")
        return rows.select(name, F.explode(F.concat(F.coalesce(variants, empty), F.coalesce(parts, empty))).alias("key"))

    # The planner takes a table of variants for as small as its texts and would broadcast it.
    pairs = (keyed(left, "left", possible_pieces).hint("merge").join(keyed(right, "right", own_pieces), "key")
             .select("left", "right").distinct())
    return pairs.withColumn("distance", F.levenshtein("left", "right", most).cast("bigint")).where("distance >= 0")
