"""Links between similar sets, found in tiles that tasks work on by themselves.

Sets that may be similar share at least one tile key (a band of MinHash values).  A tile holds the
sets of one key.  Three steps keep the work in proportion to the input:

* keys that only one set has are dropped, and tiles with the same members are compared once;
* a crowded tile is cut into parts, and each pair of parts is a tile of its own, so that no task
  holds an unbounded group;
* a tile returns only links that join sets not yet joined there.  They connect the same sets as all
  links do, and they are fewer than the members, where the links may be as many as the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslab.session import materialize

PART_MEMBERS = 2048
PART_ELEMENTS = 1 << 21
BITS_PER_ELEMENT = 8
MOST_BITS = 1 << 15


def crowded_tiles(sets: DataFrame) -> DataFrame:
    """(id, tiles): for each set of ``sets`` (id, size, keys), the tiles in which it has company.

    A tile is a struct of its key and of the number of parts it is cut into.
    """
    members = materialize(
        sets.select("id", "size", F.explode("keys").alias("key"))
        .withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1"), "shared-tiles")
    shared = members.groupBy("key", "members").agg(
        F.sum(F.col("size").cast("double")).alias("elements"),
        F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("low"), F.max("id").alias("high"))
    parts = F.greatest(F.ceil(F.col("members") / PART_MEMBERS), F.ceil(F.col("elements") / PART_ELEMENTS))
    once = (shared.groupBy("members", "elements", "who", "low", "high").agg(F.min("key").alias("key"))
            .select("key", parts.cast("int").alias("parts")))
    return members.select("id", "key").join(once, "key").groupBy("id").agg(F.collect_list(F.struct("key", "parts")).alias("tiles"))


def placements(set_id: int, tiles: list[dict]) -> Iterator[tuple[int, int, int]]:
    """(key, pair of parts, own part) for every tile that one set goes to."""
    for tile in tiles:
        parts = tile["parts"]
        own = (set_id * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> 33
        own %= parts
        for other in range(parts):
            yield tile["key"], min(own, other) * parts + max(own, other), own


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    bits = min(MOST_BITS, max(64, 1 << int(BITS_PER_ELEMENT * sizes.max() - 1).bit_length()))
    flags = np.zeros((len(sets), bits), bool)
    for row, values in enumerate(sets):
        flags[row, (values & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sets is at least ``percent`` of the union."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = np.count_nonzero(b[at] == a)
    return 100 * both >= percent * (len(a) + len(b) - both)


def joining_links(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links of one tile that join sets not yet joined.

    ``sets`` are sorted arrays of distinct 64-bit values.  Two of them link when the intersection is at
    least ``percent`` of the union.  In order of size, each set meets only the band of sizes that can
    reach this.  A bit set in one bitmap alone stands for an element outside the other set, so bit
    counts bound the intersection from above; only pairs within the bound are intersected exactly.
    """
    if len(ids) < 3:
        if len(ids) == 2 and _similar(*sorted(sets, key=len), percent):
            yield ids[0], ids[1]
        return
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets, ids = sizes[order], [sets[i] for i in order], [ids[i] for i in order]
    root = np.arange(len(ids))
    bitmaps = None
    for i in range(len(ids) - 1):
        stop = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, stop)
        others = others[root[i + 1:stop] != root[i]]
        if not len(others):
            continue
        bitmaps = _bitmaps(sets, sizes) if bitmaps is None else bitmaps
        common = bitmaps[others] & bitmaps[i]
        most = np.minimum(sizes[i] - np.bitwise_count(bitmaps[i] ^ common).sum(1, dtype=np.int64),
                          sizes[others] - np.bitwise_count(bitmaps[others] ^ common).sum(1, dtype=np.int64))
        others = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
        for j in others:
            if root[i] != root[j] and _similar(sets[i], sets[j], percent):
                root[root == root[j]] = root[i]
                yield ids[i], ids[j]


def links_in_tiles(placed: DataFrame, as_sets: Callable[[pa.Array], Iterable[np.ndarray]], percent: int) -> DataFrame:
    """(src, dst): joining links of all tiles of ``placed`` (key, pair, id, content binary).

    ``as_sets`` turns a column of contents into sets, see :func:`joining_links`.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members, found = None, {}, []
        for batch in batches:
            for key, pair, set_id, elements in zip(*(batch.column(k).to_pylist() for k in range(3)), as_sets(batch.column(3))):
                if (key, pair) != tile:
                    found += joining_links(list(members), list(members.values()), percent)
                    tile, members = (key, pair), {}
                members[set_id] = elements
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["src", "dst"])
                found = []
        if found := [*found, *joining_links(list(members), list(members.values()), percent)]:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["src", "dst"])

    return (placed.select("key", "pair", "id", "content").repartition("key", "pair")
            .sortWithinPartitions("key", "pair").mapInArrow(find, "src long, dst long"))
