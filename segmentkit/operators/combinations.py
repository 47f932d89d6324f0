"""Combinations of traits that many rows of a segment share (frequent item sets), with their lift.

Combinations grow one trait at a time: one can only be frequent in a segment
if every smaller one in it is (Agrawal and Srikant, 1994). Each size is one
pass over the rows, in which tasks count all candidates at once with packed
bits. The number of candidates depends on how traits combine, not on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.stats import unpivot
from segmentkit.session import durable

Combination = tuple[int, ...]


def _grown(frequent: set[Combination]) -> set[Combination]:
    """Combinations one larger of which every part is frequent."""
    by_start: dict[Combination, list[int]] = {}
    for c in frequent:
        by_start.setdefault(c[:-1], []).append(c[-1])
    return {(*start, a, b) for start, ends in by_start.items() for a, b in combinations(sorted(ends), 2)
            if all((*start[:i], *start[i + 1:], a, b) in frequent for i in range(len(start)))}


def _count(encoded: DataFrame, columns: list[int], wanted: list[Combination], segments: int) -> np.ndarray:
    """Rows that hold each combination, per segment; trait i stands in column ``columns[i]``."""
    sets = np.array(wanted)

    def counted(batches):
        import numpy as np
        import pandas as pd

        n = np.zeros((len(sets), segments), int)
        for pdf in batches:
            codes = pdf.to_numpy()
            held = np.packbits(np.array([codes[:, c + 1] == i for i, c in enumerate(columns)]), axis=1)
            inside = np.packbits(np.array([codes[:, 0] == s for s in range(segments)]), axis=1)
            for at in range(0, len(sets), 500):
                all_held = np.bitwise_and.reduce(held[sets[at:at + 500]], axis=1)
                for s in range(segments):
                    n[at:at + 500, s] += np.bitwise_count(all_held & inside[s]).sum(axis=1, dtype=int)
        c, s = np.nonzero(n)
        yield pd.DataFrame({"c": c, "s": s, "n": n[c, s]})

    out = np.zeros((len(sets), segments), int)
    for row in encoded.mapInPandas(counted, "c long, s long, n long").groupBy("c", "s").agg(F.sum("n").alias("n")).collect():
        out[row["c"], row["s"]] = row["n"]
    return out


def trait_combinations(rows: DataFrame, segment: str, traits: Sequence[str], percent: int = 10, least: int = 10) -> DataFrame:
    """(segment, traits, n, share, lift) of combinations of two or more traits.

    ``traits`` are text columns; a trait is 'column=level' and a null is none.
    Listed is what at least ``percent`` % and at least ``least`` rows of a
    segment have. ``lift`` compares its share there with that among all rows.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(segment).agg(F.count(F.lit(1))).collect()}
    names = sorted(sizes)
    total = np.array([sizes[s] for s in names])

    def frequent_in(n: np.ndarray) -> np.ndarray:
        return (100 * n >= percent * total) & (n >= least)

    levels = unpivot(rows, [segment], traits, "column", "level", "string").where("level is not null").groupBy(segment, "column", "level").agg(
        F.count(F.lit(1)).alias("n"))
    per_segment = F.broadcast(rows.sparkSession.createDataFrame([(s, int(sizes[s])) for s in names], f"_segment {rows.schema[segment].dataType.simpleString()}, size long"))
    common = levels.join(per_segment, F.col(segment) == F.col("_segment")).where((F.col("n") * 100 >= F.col("size") * percent) & (F.col("n") >= least))
    items = sorted({(traits.index(r["column"]), r["level"]) for r in common.select("column", "level").distinct().collect()})
    if not items:
        return rows.sparkSession.createDataFrame([], f"segment {rows.schema[segment].dataType.simpleString()}, traits array<string>, n long, share double, lift double")

    def number(col: Column, options: list[tuple[object, int]]) -> Column:
        known = F.create_map(*[F.lit(x) for pair in options for x in pair]) if options else None
        return F.coalesce(F.try_element_at(known, col), F.lit(-1)) if options else F.lit(-1)

    encoded = durable(rows.select(number(F.col(segment), [(s, i) for i, s in enumerate(names)]).alias("_s"), *[
        number(F.col(t), [(level, i) for i, (c, level) in enumerate(items) if c == k]).alias(f"_{k}") for k, t in enumerate(traits)]))
    columns = [c for c, _ in items]
    found, singles = [], _count(encoded, columns, [(i,) for i in range(len(items))], len(names))
    frequent = [{(i,) for i in np.flatnonzero(f)} for f in frequent_in(singles).T]
    while wanted := sorted(set().union(*(_grown(f) for f in frequent))):
        wanted = [c for c in wanted if columns[c[-2]] != columns[c[-1]]]  # one column has one level
        if not wanted:
            break
        n = _count(encoded, columns, wanted, len(names))
        often = frequent_in(n)
        frequent = [{wanted[i] for i in np.flatnonzero(f)} for f in often.T]
        for i, s in zip(*np.nonzero(often)):
            share = n[i, s] / total[s]
            found.append((names[s], [f"{traits[columns[t]]}={items[t][1]}" for t in wanted[i]], int(n[i, s]), float(share), float(share / (n[i].sum() / total.sum()))))
    return rows.sparkSession.createDataFrame(found, f"segment {rows.schema[segment].dataType.simpleString()}, traits array<string>, n long, share double, lift double")
