"""Join short texts that are a few edits apart, without comparing all pairs.

A text cut into ``k + 1`` pieces keeps at least one of them whole through any
``k`` edits, shifted by at most ``k`` places. Pieces are the keys of an
ordinary join; what meets is then checked by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_starts(length: Column, edits: int) -> list[Column]:
    """Where each piece of a text of this length starts, and the end of the last."""
    return [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]


def _piece(length: Column, number: int, text: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(number).alias("number"), text.alias("text"))


def join_similar(left: DataFrame, right: DataFrame, left_text: str, right_text: str, edits: int = 2) -> DataFrame:
    """Pairs of rows whose texts are at most ``edits`` edits apart, with their distance as ``edits``.

    An edit inserts, deletes or replaces one code point. Both texts must be
    distinct names; null texts match nothing. Rows of ``right`` that share a
    text each give a pair. Texts shorter than ``edits + 1`` have empty pieces,
    which meet all texts of about their length.
    """
    n = F.length(right_text)
    cuts = _piece_starts(n, edits)
    own = F.array(*[_piece(n, i, F.substring(right_text, cuts[i] + 1, cuts[i + 1] - cuts[i])) for i in range(edits + 1)])
    texts = right.select(right_text).where(F.col(right_text).isNotNull()).distinct()
    filed = texts.withColumn("_piece", F.explode(own))

    shifts = F.sequence(F.lit(-edits), F.lit(edits))

    def places(length: Column, number: int) -> Column:
        """Parts of the left text that a piece of a text of ``length`` may have become."""
        start, end = _piece_starts(length, edits)[number:number + 2]
        inside = F.filter(shifts, lambda by: (start + by >= 0) & (end + by <= F.length(left_text)))
        return F.transform(inside, lambda by: _piece(
            length, number, F.substring(left_text, start + by + 1, end - start)))

    def could_be(length: Column) -> Column:
        return F.flatten(F.array(*[places(length, number) for number in range(edits + 1)]))

    lengths = F.sequence(F.greatest(F.length(left_text) - edits, F.lit(0)), F.length(left_text) + edits)
    asked = left.select(left_text).where(F.col(left_text).isNotNull()).distinct().withColumn(
        "_piece", F.explode(F.array_distinct(F.flatten(F.transform(lengths, could_be)))))
    distance = F.levenshtein(left_text, right_text)
    near = (asked.join(filed, "_piece").select(left_text, right_text).distinct()
            .withColumn("edits", distance).where(F.col("edits") <= edits))
    return left.join(near, left_text).join(right, right_text)
