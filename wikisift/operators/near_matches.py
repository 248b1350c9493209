"""Fuzzy matching of texts at edit distance 1 (one insertion, deletion or substitution).

Two such texts are identical outside one short block. Each text therefore gets one blocking key
(``frame``) per block, a hash of the text around it, and only blocks whose key occurs on both sides
are compared character by character. The block size is about the square root of the text length,
which keeps long texts cheap. Known texts are aggregated per key before the join, so matching pairs
are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikisift.operators.skew import skew_join
from wikisift.sources.scratch import discard, materialize


def one_edit_matches(texts: DataFrame) -> DataFrame:
    """For each unknown text, count the known texts one edit away and find the first in sort order.

    ``texts`` has one row ``(text, known)`` per distinct non-empty text and should be materialized.
    Returns ``(text, matches, first_match)`` for the texts that have a match.
    """
    blocks = materialize(_blocking_keys(texts))
    shared_keys = (
        blocks.groupBy("frame")
        .agg(F.expr("bool_or(known) AND bool_or(NOT known) AS both_sides"))
        .filter("both_sides")
    )
    candidates = materialize(
        _edit_keys(skew_join(blocks, shared_keys, "frame", "left_semi"))
    )
    discard(blocks)

    join_keys = ["edit", "place", "shorter"]
    known_matches = (
        candidates.filter("known")
        .groupBy(join_keys)
        .agg(F.count("*").alias("matches"), F.min("text").alias("first_match"))
    )
    return (
        skew_join(candidates.filter("NOT known"), known_matches, join_keys, "inner")
        .groupBy("text")
        .agg(
            F.sum("matches").alias("matches"), F.min("first_match").alias("first_match")
        )
    )


def _blocking_keys(texts: DataFrame) -> DataFrame:
    # Block boundaries follow the shorter text of a pair, so each text is keyed twice: as is, and
    # as the longer text, whose block has an extra character.
    return (
        texts.selectExpr("text", "known", "explode(array(0, 1)) AS extra")
        .withColumn("length", F.expr("length(text) - extra"))
        .withColumn("width", F.expr("int(sqrt(length)) + 2"))
        .withColumn("start", F.expr("explode(sequence(0, length, width))"))
        .withColumn(
            "frame",
            F.expr(
                "xxhash64(length, left(text, start), substr(text, start + width + extra + 1))"
            ),
        )
    )


def _edit_keys(blocks: DataFrame) -> DataFrame:
    """Build join keys such that texts one edit apart share exactly one, and other texts share none."""
    positions = blocks.withColumn(
        "cut", F.expr("explode(sequence(start + 1, start + width))")
    ).filter("cut <= length + extra")
    delete_char_sql = "left(text, cut - 1) || substr(text, cut + 1)"
    # Deleting any character in a run of repeats gives the same text, so only delete the first.
    is_run_start = "cut = 1 OR substr(text, cut, 1) != substr(text, cut - 1, 1)"
    deletion_keys = positions.filter(f"extra = 0 OR {is_run_start}").selectExpr(
        "text",
        "known",
        "CASE WHEN extra = 0 THEN 'replaced' WHEN known THEN 'deleted' ELSE 'inserted' END AS edit",
        "IF(extra = 0, cut, start) AS place",
        f"{delete_char_sql} AS shorter",
    )
    full_text_keys = blocks.filter("extra = 0").selectExpr(
        "text", "known", "IF(known, 'inserted', 'deleted')", "start", "text"
    )
    return deletion_keys.union(full_text_keys)
