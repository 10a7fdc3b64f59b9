"""Exact nearest donors by Gower distance, without comparing every pair.

Donors are dealt to blocks by cells: each text column's values are split into two
halves of about equal frequency, each number at its mean, and nulls stand apart.  A cell
keeps the range of its numbers and the values it holds, which gives the least
distance that any of its donors can have.  A first search compares only donors
that differ in few texts, which is enough for most rows.  For the others it tells how
far the k nearest are at most, and a second one reads all blocks that can hold a nearer donor.

Within a block, donors are found by equal texts.  A text that differs adds 1 to
the summed distance, so the donors that differ in few texts are looked up first, and
those that differ in more only while they can still be nearer than the k found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from orchard._shipping import ship_by_value
from orchard.session import cut_lineage

ship_by_value(__name__)

# Cells are summarized on the driver and sent to every task, so their number is bounded.
MAX_CELLS = 4096
CELLS_PER_BLOCK = 8
BLOCK_ROWS = 1 << 18
# Up to so many blocks are all read at once: a first search would cost more than it saves.
FEW_BLOCKS = 3
# Rows of one task at least, where blocks are copied to keep all cores busy.
MIN_VISITS = 2048
# Text values of a cell are remembered as bits of this many 64-bit words.
WORDS = 4
SLACK = 1e-9
# Differing texts that the first search, and the first look into a block, allow.
FIRST_DIFFERENCES = 2
# Equal texts are looked up together until about so many donors are left.
FEW_DONORS = 64
# Numbers that are compared first, to drop pairs that are too far apart.
TELLING_NUMBERS = 6
# Rows and pairs compared at a time.
BATCH_ROWS = 8192
BATCH_PAIRS = 1 << 20

CANDIDATES = "_id long, target int, donor long, distance double, value string"


@dataclass(frozen=True)
class Layout:
    """Columns of packed rows: numbers ``n<i>`` (NaN counts as null), hashed texts ``t<i>`` (0: null), targets ``v<i>``."""

    numbers: list[str]
    texts: list[str]
    targets: list[str]
    spans: np.ndarray

    def pack(self, df: DataFrame, id_col: str) -> DataFrame:
        return df.select(
            F.col(id_col).cast("long").alias("_id"),
            *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"n{i}") for i, c in enumerate(self.numbers)],
            *[F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(c)).alias(f"t{i}") for i, c in enumerate(self.texts)],
            *[F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(self.targets)],
        )

    def arrays(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers, text codes and which targets are present, one row each."""
        return (
            rows[[f"n{i}" for i in range(len(self.numbers))]].to_numpy("float64"),
            rows[[f"t{i}" for i in range(len(self.texts))]].to_numpy("int64"),
            rows[[f"v{i}" for i in range(len(self.targets))]].notna().to_numpy(),
        )


def _bit(text: str) -> Column:
    return F.pmod(F.col(text), F.lit(64 * WORDS))


def _cell_column(donors: DataFrame, layout: Layout, max_cells: int) -> Column:
    """The cell of a packed row: which half of each column it falls in, for as many columns as fit."""
    texts = [f"t{i}" for i in range(len(layout.texts))]
    numbers = [f"n{i}" for i in range(len(layout.numbers))]
    cell, n_cells = F.lit(0), 1
    counts: dict[str, dict[int, int]] = {t: {} for t in texts}
    if texts:
        values = F.array(*[F.struct(F.lit(t).alias("text"), F.when(F.col(t) != 0, _bit(t)).alias("bit")) for t in texts])
        for r in donors.select(F.explode(values).alias("v")).groupBy("v.text", "v.bit").count().collect():
            counts[r["text"]][r["bit"]] = r["count"]
    halves = []
    for t in texts:
        nullable = counts[t].pop(None, 0) > 0
        upper, weight = [], [0, 0]
        for bit, n in sorted(counts[t].items(), key=lambda item: (-item[1], item[0])):
            side = int(weight[1] < weight[0])
            weight[side] += n
            if side:
                upper.append(bit)
        halves.append((F.col(t) == 0, _bit(t).isin(upper) if upper else F.lit(False), nullable))
    if numbers:
        stats = donors.agg(
            *[F.avg(n).alias(n) for n in numbers],
            *[F.count_if(F.col(n).isNull()).alias(f"{n}_null") for n in numbers],
        ).first()
        halves += [(F.col(n).isNull(), F.col(n) > F.lit(stats[n]), stats[f"{n}_null"] > 0) for n in numbers if stats[n] is not None]
    for is_null, is_upper, nullable in halves:
        symbols = 3 if nullable else 2
        if n_cells * symbols > max_cells:
            break
        cell = cell * symbols + F.when(is_null, F.lit(symbols - 1)).when(is_upper, F.lit(1)).otherwise(F.lit(0))
        n_cells *= symbols
    return cell.cast("int")


class Cells:
    """What each cell holds, and the least distance of its donors from given rows."""

    def __init__(self, donors: DataFrame, layout: Layout, block_rows: int):
        self.layout = layout
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(layout.numbers)):
            aggs += [F.min(f"n{i}").alias(f"lo{i}"), F.max(f"n{i}").alias(f"hi{i}"), F.count(f"n{i}").alias(f"nn{i}")]
        for i in range(len(layout.texts)):
            held = F.col(f"t{i}") != 0
            aggs.append(F.count_if(held).alias(f"nt{i}"))
            for w in range(WORDS):
                here = held & (F.floor(_bit(f"t{i}") / 64) == w)
                word = F.when(here, F.call_function("shiftleft", F.lit(1).cast("long"), (_bit(f"t{i}") % 64).cast("int")))
                aggs.append(F.coalesce(F.bit_or(word), F.lit(0)).alias(f"w{i}_{w}"))
        aggs += [F.count(f"v{i}").alias(f"held{i}") for i in range(len(layout.targets))]
        found = donors.groupBy("_cell").agg(*aggs).orderBy("_cell").toPandas()
        self.ids = found["_cell"].to_numpy("int64")
        self.rows = found["rows"].to_numpy("int64")
        self.held = found[[f"held{i}" for i in range(len(layout.targets))]].to_numpy("int64")
        self.low = [found[f"lo{i}"].to_numpy("float64") for i in range(len(layout.numbers))]
        self.high = [found[f"hi{i}"].to_numpy("float64") for i in range(len(layout.numbers))]
        self.filled = [found[f"n{kind}{i}"].to_numpy("int64") for kind, cols in (("n", layout.numbers), ("t", layout.texts)) for i in range(len(cols))]
        self.words = [np.stack([found[f"w{i}_{w}"].to_numpy("int64") for w in range(WORDS)]) for i in range(len(layout.texts))]
        # Neighbouring cells share a block; a cell of more rows than a block is spread over several.
        self.block = (np.cumsum(self.rows) - self.rows) // block_rows
        self.pieces = np.maximum(1, -(-self.rows // block_rows))

    def gaps(self, numbers: np.ndarray, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per column: least contribution (row x cell), whether it counts, and whether nulls may hide it."""
        for i, span in enumerate(self.layout.spans):
            x = numbers[:, i, None]
            gap = np.fmax(np.fmax(self.low[i] - x, x - self.high[i]), 0.0) / span if span > 0 else np.zeros((len(x), len(self.rows)))
            yield gap, ~np.isnan(x) & (self.filled[i] > 0), self.filled[i] < self.rows
        for i, words in enumerate(self.words):
            code = texts[:, i]
            bit = np.mod(code, 64 * WORDS)
            filled = self.filled[len(self.layout.spans) + i]
            absent = (words[bit // 64] >> (bit % 64)[:, None]) & 1 == 0
            yield absent.astype("float64"), (code != 0)[:, None] & (filled > 0), filled < self.rows

    def alike(self, numbers: np.ndarray, texts: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """Row x cell: cells that may hold a donor of a missing target that differs in few texts."""
        differing = np.zeros((len(texts), len(self.rows)), "int64")
        for gap, counts, nullable in list(self.gaps(numbers, texts))[len(self.layout.spans):]:
            differing += (gap > 0) & counts & ~nullable
        useful = (missing[:, None, :] & (self.held > 0)[None]).any(axis=2)
        return useful & (differing <= FIRST_DIFFERENCES)

    def within(self, numbers: np.ndarray, texts: np.ndarray, missing: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Row x cell: cells that may hold a donor of a missing target within its limit.

        A distance is a mean over columns present on both sides.  Where a
        cell's column has some nulls, a donor may leave it out, so it adds no more than the limit.
        """
        gaps = list(self.gaps(numbers, texts))
        near = np.zeros((len(numbers), len(self.rows)), bool)
        for t in range(missing.shape[1]):
            some = np.flatnonzero(missing[:, t])
            limit = limits[some, t, None]
            room = np.zeros((len(some), len(self.rows)))
            for gap, counts, nullable in gaps:
                least = np.where(nullable, np.minimum(gap[some], limit), gap[some])
                room += np.where(counts[some], np.where(np.isinf(limit), 0.0, limit) - least, 0.0)
            near[some] |= ((room >= -SLACK) | np.isinf(limit)) & (self.held[:, t] > 0)
        return near


def _visits(rows: DataFrame, cells: Cells, limited: bool) -> DataFrame:
    """Each row once, with the blocks to read."""
    layout = cells.layout
    limits = [f"u{i}" for i in range(len(layout.targets))]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                numbers, texts, present = layout.arrays(part)
                if limited:
                    at_most = part[limits].to_numpy("float64")
                    chosen = cells.within(numbers, texts, ~present, np.where(np.isnan(at_most), np.inf, at_most))
                else:
                    chosen = cells.alike(numbers, texts, ~present)
                row, cell = np.nonzero(chosen)
                pieces = cells.pieces[cell]
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                read = np.unique(np.stack([np.repeat(row, pieces), np.repeat(cells.block[cell], pieces) + piece]), axis=1)
                yield part.assign(_blocks=np.split(read[1].astype("int64"), np.searchsorted(read[0], np.arange(1, len(part)))))

    return rows.mapInPandas(choose, rows.select("*").schema.add("_blocks", ArrayType(LongType())))


def gower(numbers, texts, donor_numbers, donor_texts, spans) -> np.ndarray:
    """Distances of every row from every donor; infinite where no column is present on both sides."""
    total = np.zeros((len(numbers), len(donor_numbers)))
    valid = np.zeros(total.shape)
    for i, span in enumerate(spans):
        gap = np.abs(numbers[:, i, None] - donor_numbers[None, :, i])
        ok = ~np.isnan(gap)
        if span > 0:
            total += np.where(ok, gap / span, 0.0)
        valid += ok
    for i in range(texts.shape[1]):
        a, b = texts[:, i, None], donor_texts[None, :, i]
        ok = (a != 0) & (b != 0)
        total += ok & (a != b)
        valid += ok
    return np.where(valid > 0, total / np.maximum(valid, 1), np.inf)


def _lookups(columns: list[int], shares: np.ndarray, differences: int, left: float, same=(), differ=()):
    """Ways to agree in all but ``differences`` of the columns: ``(same, differ, not looked at)``, each pair in one.

    ``left`` is about how many donors agree so far.
    """
    if not columns or left <= FEW_DONORS:
        yield same, differ, columns
        return
    column, *rest = columns
    yield from _lookups(rest, shares, differences, left * shares[column], (*same, column), differ)
    if differences:
        yield from _lookups(rest, shares, differences - 1, left, same, (*differ, column))


def _gathered(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same pairs in fewer, larger pieces."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size >= BATCH_PAIRS:
            yield tuple(np.concatenate(part) for part in zip(*held))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(part) for part in zip(*held))


def _alike(flags: np.ndarray) -> np.ndarray:
    """A number from 0 for every row of flags, the same for equal rows."""
    code = np.zeros(len(flags), "int64")
    for start in range(0, flags.shape[1], 30):
        for flag in flags[:, start:start + 30].T:
            code = 2 * code + flag
        code = np.unique(code, return_inverse=True)[1].ravel()
    return code


class Kind:
    """Donors of a block that hold the same texts and targets, found by equal texts."""

    def __init__(self, members: np.ndarray, texts: np.ndarray, filled: np.ndarray, held: np.ndarray):
        self.members, self.filled, self.held = members, filled, held
        self.texts = np.ascontiguousarray(texts[members].T)
        self.sorted: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray]] = {}
        self.held_values: dict[int, np.ndarray] = {}

    def values(self, column: int) -> np.ndarray:
        if column not in self.held_values:
            self.held_values[column] = np.unique(self.texts[column])
        return self.held_values[column]

    @staticmethod
    def key(texts: np.ndarray, same: tuple[int, ...]) -> np.ndarray:
        key = np.zeros(texts.shape[1], "int64")
        for c in same:
            key = key * np.int64(6364136223846793005) + texts[c]
        return key

    def equal(self, texts: np.ndarray, same: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row and a donor that agree in the texts ``same``, in batches."""
        if same not in self.sorted:
            key = self.key(self.texts, same)
            order = np.argsort(key, kind="stable").astype("int32")
            self.sorted[same] = order, key[order]
        order, keys = self.sorted[same]
        wanted = self.key(texts, same)
        first = np.searchsorted(keys, wanted)
        n = np.searchsorted(keys, wanted, "right") - first
        ends = np.cumsum(n)
        start = 0
        while start < len(n):
            before = ends[start] - n[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + BATCH_PAIRS, "right")))
            size = n[start:stop]
            row = np.repeat(np.arange(start, stop), size)
            yield row, order[np.arange(len(row)) + np.repeat(first[start:stop] - (ends[start:stop] - size - before), size)]
            start = stop

    def pairs(
        self, texts: np.ndarray, columns: list[int], shares: np.ndarray, least: int, most: int, room: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs that differ in ``least`` to ``most`` of the columns, each once, with that number."""
        room = np.minimum(room, most)
        # Texts that no donor here holds differ from all of them, so there is nothing to look up by them.
        foreign = np.zeros(texts.shape, bool)
        for c in columns:
            foreign[c] = ~np.isin(texts[c], self.values(c))
        for same, differ, rest in _lookups(columns, shares, most, len(self.members)):
            least_differing = len(differ) + foreign[list(rest)].sum(axis=0)
            asking = np.flatnonzero(~foreign[list(same)].any(axis=0) & (least_differing <= room))
            for row, donor in self.equal(texts[:, asking], same):
                row = asking[row]
                differing = np.full(len(row), len(differ), "int8")
                for c in rest:
                    differing += texts[c][row] != self.texts[c][donor]
                keep = np.flatnonzero((differing >= least) & (differing <= room[row]))
                row, donor, differing = row[keep], donor[keep], differing[keep]
                for c in differ:
                    keep = texts[c][row] != self.texts[c][donor]
                    row, donor, differing = row[keep], donor[keep], differing[keep]
                yield row, donor, differing


def _first_k(row: np.ndarray, distance: np.ndarray, donor: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` nearest, in order; ties go to the smaller donor."""
    if not len(row):
        return np.empty(0, "int64")
    # One sort by a joint number drops most pairs; only the others are put in exact order.
    joint = row + np.minimum(distance, 1.0) / 2
    size = np.bincount(row)
    last = np.cumsum(size) - np.maximum(size - k, 0) - 1
    near = np.flatnonzero(joint <= np.sort(joint)[last][row] + SLACK)
    row, distance, donor = row[near], distance[near], donor[near]
    order = np.lexsort((donor, distance, row))
    ordered = row[order]
    return near[order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]]


class Block:
    """A block of donors in ascending order of their ids."""

    def __init__(self, numbers: np.ndarray, texts: np.ndarray, held: np.ndarray, spans: np.ndarray):
        self.numbers, self.spans = np.ascontiguousarray(numbers.T), spans
        spread = [np.nanstd(x) / span if span > 0 and not np.isnan(x).all() else 0.0 for x, span in zip(self.numbers, spans)]
        self.telling = [i for i in np.argsort(spread)[::-1][:TELLING_NUMBERS] if spread[i] > 0]
        filled = texts != 0
        kind = _alike(np.hstack([filled, held]))
        self.kinds = []
        for i in range(kind.max() + 1):
            members = np.flatnonzero(kind == i)
            self.kinds.append(Kind(members, texts, np.flatnonzero(filled[members[0]]), held[members[0]]))
        # How likely two donors agree in each text.
        self.shares = np.array([
            ((np.unique(t[t != 0], return_counts=True)[1] / max(1, np.count_nonzero(t))) ** 2).sum() for t in texts.T
        ])

    def within(self, numbers: np.ndarray, row: np.ndarray, donor: np.ndarray, differing: np.ndarray, room: np.ndarray):
        """The pairs whose summed distance may be within each row's ``room``, judged by the numbers that differ most."""
        least = differing.astype("float64")
        for i in self.telling:
            gap = np.abs(numbers[i][row] - self.numbers[i][donor]) / self.spans[i]
            least += np.fmax(gap, 0.0)
            keep = np.flatnonzero(least <= room[row])
            row, donor, differing, least = row[keep], donor[keep], differing[keep], least[keep]
        return row, donor, differing

    def distances(self, numbers: np.ndarray, row: np.ndarray, donor: np.ndarray, differing: np.ndarray, n_texts: int) -> np.ndarray:
        """Distances of pairs that share ``n_texts`` texts, of which ``differing`` differ."""
        total, valid = np.zeros(len(row)), np.full(len(row), n_texts)
        for mine, theirs, span in zip(numbers, self.numbers, self.spans):
            gap = np.abs(mine[row] - theirs[donor])
            ok = ~np.isnan(gap)
            if span > 0:
                total += np.where(ok, gap / span, 0.0)
            valid += ok
        # Ones are added singly, so that equal distances are equal to the last bit.
        for i in range(differing.max(initial=0)):
            total += differing > i
        return np.where(valid > 0, total / np.maximum(valid, 1), np.inf)

    def nearest(
        self, numbers: np.ndarray, texts: np.ndarray, missing: np.ndarray, limits: np.ndarray, k: int, differences: int | None = None
    ):
        """``(row, target, donor, distance)`` of the ``k`` nearest donors within ``limits`` for rows alike in nulls.

        With ``differences``, only donors that differ in no more texts count.
        """
        numbers, texts = np.ascontiguousarray(numbers.T), np.ascontiguousarray(texts.T)
        filled, lacking = np.flatnonzero(texts[:, 0] != 0), np.flatnonzero(missing)
        present = np.count_nonzero(~np.isnan(numbers), axis=0)
        useful = []
        for kind in self.kinds:
            if kind.held[lacking].any():
                useful.append((kind, sorted(np.intersect1d(kind.filled, filled).tolist(), key=self.shares.__getitem__)))
        best = {t: (np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0)) for t in lacking}
        limits = limits.copy()
        least, most = 0, FIRST_DIFFERENCES
        while useful:
            found = {t: [best[t]] for t in lacking}
            for kind, columns in useful:
                targets = [t for t in lacking if kind.held[t]]
                columns_present = np.maximum(present + len(columns), 1)
                room = (limits[:, targets].max(axis=1) + SLACK) * columns_present
                asking = np.flatnonzero(room >= least)
                if not len(asking):
                    continue
                for row, donor, differing in _gathered(kind.pairs(texts[:, asking], columns, self.shares, least, most, room[asking])):
                    row, donor = asking[row], kind.members[donor]
                    row, donor, differing = self.within(numbers, row, donor, differing, room)
                    distance = self.distances(numbers, row, donor, differing, len(columns))
                    for t in targets:
                        near = distance <= limits[row, t] + SLACK
                        found[t].append((row[near], donor[near], distance[near]))
            for t in lacking:
                row, donor, distance = (np.concatenate(part) for part in zip(*found[t]))
                top = _first_k(row, distance, donor, k)
                row, donor, distance = best[t] = row[top], donor[top], distance[top]
                last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == k - 1)
                limits[row[last], t] = np.minimum(limits[row[last], t], distance[last])
            least, most = most + 1, most + 1
            useful = [(kind, columns) for kind, columns in useful if len(columns) >= least and (differences is None or least <= differences)]
        for t, (row, donor, distance) in best.items():
            yield row, np.full(len(row), t), donor, distance


def _search(
    visits: DataFrame, donors: DataFrame, layout: Layout, k: int, block_rows: int, differences: int | None = None
) -> DataFrame:
    """The ``k`` nearest donors of each row and missing target in the blocks it visits."""
    limits = [f"u{i}" for i in range(len(layout.targets))]

    def nearest(rows: pd.DataFrame, givers: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(givers):
            givers = givers.sort_values("_id", kind="stable")
            numbers, texts, present = layout.arrays(rows)
            at_most = rows[limits].to_numpy("float64")
            at_most = np.where(np.isnan(at_most), np.inf, at_most)
            block = Block(*layout.arrays(givers), layout.spans)
            alike = _alike(np.hstack([texts != 0, present]))
            for group in np.split(np.argsort(alike, kind="stable"), np.cumsum(np.bincount(alike))[:-1]):
                for start in range(0, len(group), BATCH_ROWS):
                    part = group[start:start + BATCH_ROWS]
                    for row, target, donor, distance in block.nearest(numbers[part], texts[part], ~present[part[0]], at_most[part], k, differences):
                        found.append((part[row], target, donor, distance))
        if not found:
            kinds = {"_id": "int64", "target": "int32", "donor": "int64", "distance": "float64", "value": "object"}
            return pd.DataFrame({name: pd.Series([], dtype=kind) for name, kind in kinds.items()})
        row, target, donor, distance = (np.concatenate(part) for part in zip(*found))
        ids, donor_ids = rows["_id"].to_numpy(), givers["_id"].to_numpy()
        values = givers[[f"v{i}" for i in range(len(layout.targets))]].to_numpy(object)[donor, target]
        return pd.DataFrame({"_id": ids[row], "target": target, "donor": donor_ids[donor], "distance": distance, "value": pd.Series(values, dtype=object)})

    # A block is copied for about as many tasks as keep all cores busy, and so that none gets more than block_rows rows.
    spark = visits.sparkSession
    # Rows are copied only on their way to the blocks: stored copies would outgrow the table.
    visits = visits.withColumn("_block", F.explode("_blocks")).drop("_blocks")
    load = visits.groupBy("_block").count().orderBy("_block").toPandas()
    share = max(MIN_VISITS, load["count"].sum() / (4 * spark.sparkContext.defaultParallelism))
    load["_copies"] = np.ceil(load["count"] / min(block_rows, share)).astype("int64")
    load["_start"] = load["_copies"].cumsum() - load["_copies"]
    copies = F.broadcast(spark.createDataFrame(load[["_block", "_copies", "_start"]], "_block long, _copies long, _start long"))
    own = F.col("_start") + F.pmod(F.xxhash64("_id"), "_copies")
    every = F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_copies") - 1))
    # Each copy has a partition to itself: by hash, some tasks would get several and the others none.
    n_parts = max(1, int(load["_copies"].sum()))
    asking, giving = (
        side.join(copies, "_block").withColumn("_part", part).withColumn("_part", F.col("_part").cast("int"))
        .drop("_block", "_copies", "_start").repartitionById(n_parts, "_part")
        for side, part in ((visits, own), (donors, every))
    )
    candidates = asking.groupBy("_part").cogroup(giving.groupBy("_part")).applyInPandas(nearest, CANDIDATES)
    place = Window.partitionBy("_id", "target").orderBy("distance", "donor")
    return candidates.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k)


def nearest_donors(
    rows: DataFrame, donors: DataFrame, id_col: str, targets: Sequence[str],
    numbers: Sequence[str], texts: Sequence[str], spans: Sequence[float], k: int = 5, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(_id, target, donor, distance, value, place)``: the ``k`` nearest donors for every missing target.

    ``target`` is the position in ``targets``; donors hold a value there.
    Distances are means over the columns present on both sides: a number adds
    its difference over its span (0 for a span of 0), a text 0 or 1.  The missing target itself is
    never present on both sides, so one distance serves all targets.  Ties go
    to the smaller donor id.  Texts are compared by 64-bit hashes.
    """
    layout = Layout(list(numbers), list(texts), list(targets), np.array(spans, "float64"))
    packed = layout.pack(donors, id_col)
    n_donors = donors.count()
    lacking = layout.pack(rows, id_col).filter(" OR ".join(f"v{i} IS NULL" for i in range(len(targets))))
    # Of their own targets, rows need only tell which are present.
    lacking = lacking.withColumns({f"v{i}": F.when(F.col(f"v{i}").isNotNull(), F.lit(1.0)) for i in range(len(targets))})
    unlimited = {f"u{i}": F.lit(None).cast("double") for i in range(len(targets))}
    lacking = lacking.withColumns(unlimited)
    if n_donors <= FEW_BLOCKS * block_rows:
        # Every row reads every block, so cells would tell nothing.
        n_blocks = max(1, math.ceil(n_donors / block_rows))
        dealt = packed.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(n_blocks)))
        return _search(lacking.withColumn("_blocks", F.array(*[F.lit(i).cast("long") for i in range(n_blocks)])), dealt, layout, k, block_rows)
    max_cells = min(MAX_CELLS, CELLS_PER_BLOCK * math.ceil(n_donors / block_rows))
    held = cut_lineage(packed.withColumn("_cell", _cell_column(packed, layout, max_cells)))
    cells = Cells(held, layout, block_rows)
    places = donors.sparkSession.createDataFrame(
        pd.DataFrame({"_cell": cells.ids.astype("int32"), "_first": cells.block, "_pieces": cells.pieces}),
        "_cell int, _first long, _pieces long",
    )
    # At most MAX_CELLS rows: a proven bound.
    placed = held.join(F.broadcast(places), "_cell").withColumn(
        "_block", F.col("_first") + F.pmod(F.xxhash64("_id"), "_pieces")
    ).drop("_first", "_pieces")
    first = cut_lineage(_search(cut_lineage(_visits(lacking, cells, limited=False)), placed, layout, k, block_rows, FIRST_DIFFERENCES))
    limits = first.filter(F.col("place") == k).groupBy("_id").agg(
        *[F.max(F.when(F.col("target") == i, F.col("distance"))).alias(f"u{i}") for i in range(len(targets))]
    )
    # A donor not compared yet differs in more texts, which alone add so much to the summed distance.
    columns = [F.col(f"n{i}").isNotNull() for i in range(len(numbers))] + [F.col(f"t{i}") != 0 for i in range(len(texts))]
    n_columns = sum((c.cast("int") for c in columns), F.lit(0))
    settled = [
        F.col(f"v{i}").isNotNull() | F.coalesce((F.col(f"u{i}") + SLACK) * n_columns < FIRST_DIFFERENCES + 1, F.lit(False))
        for i in range(len(targets))
    ]
    left = cut_lineage(lacking.drop(*unlimited).join(limits, "_id", "left").filter(~reduce(Column.__and__, settled)))
    second = _search(cut_lineage(_visits(left, cells, limited=True)), placed, layout, k, block_rows)
    return first.join(left.select("_id"), "_id", "left_anti").unionByName(second)
