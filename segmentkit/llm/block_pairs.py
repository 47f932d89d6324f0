"""Blocks of rows that all chunks of queries visit.

Chunks and blocks are written once. A task then reads some of each and pairs
them, so a chunk is never copied for the blocks it visits, neither in a
shuffle nor through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.session import durable

CHUNKS_OF_A_TASK = 64


def in_groups(rows: DataFrame, size: int, name: str, members: Column, of_a_task: int = 1) -> DataFrame:
    """Rows of one ``width`` in groups of about ``size`` by their id: width, ``<name>_no`` and ``members``, an aggregate, as ``name``.

    A task holds at most about ``of_a_task`` groups.
    """
    groups = max(1, -(-rows.count() // size))
    dealt = rows.withColumn(f"{name}_no", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    dealt = dealt.repartitionByRange(-(-2 * groups // of_a_task), "width", f"{name}_no")
    return durable(dealt.groupBy("width", f"{name}_no").agg(members.alias(name)))


def every_pair(blocks: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each block beside each chunk of its width; a block's pairs in a task follow each other."""
    return blocks.join(chunks.hint("shuffle_replicate_nl"), "width")
