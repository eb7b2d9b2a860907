"""Pack documents into fixed-size training sequences by conflict-constrained best fit.

Bins are ordered by the room they have left. Each carries bitmaps of the sources and the
duplicate clusters of its documents. A document goes into the tightest bin with enough room
whose bitmaps allow it: no two documents of one duplicate cluster, and at most
``per_source`` of one source. The search starts at the smallest sufficient room and goes on
to the next larger one until a bin is compatible; else a new bin opens.

Documents are dealt at random to lots of about ``LOT`` rows that are packed side by side;
each lot leaves at most a few unfilled bins. Only ids, sizes and keys are shuffled, and a
hot source or a large duplicate cluster is spread over all lots.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.session import stage

CAPACITY = 2048
LOT = 4000
OUTPUT = (
    "doc_id bigint, piece int, piece_start bigint, piece_size bigint, "
    "bin_id bigint, bin_start int, bin_filled int"
)


class Bins:
    """Open bins of one lot, found by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.filled: list[int] = []
        self._sources: list[list[int]] = []  # bitmap n: sources with more than n documents
        self._clusters: list[int] = []
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = 0  # bitmap of the amounts of room that some bin has

    def _fits(self, b: int, source: int, cluster: int) -> bool:
        return not (self._clusters[b] & cluster or self._sources[b][-1] & source)

    def add(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a document; ``source`` and ``cluster`` are bits. Returns bin and start."""
        larger = self._rooms >> size
        room = size
        while larger:
            skip = (larger & -larger).bit_length() - 1
            room, larger = room + skip, larger >> skip
            bins = self._with_room[room]
            for i, b in enumerate(bins):
                if self._fits(b, source, cluster):
                    bins.pop(i)
                    if not bins:
                        self._rooms &= ~(1 << room)
                    return self._put(b, size, source, cluster)
            room, larger = room + 1, larger >> 1
        self.filled.append(0)
        self._sources.append([0] * self.per_source)
        self._clusters.append(0)
        return self._put(len(self.filled) - 1, size, source, cluster)

    def _put(self, b: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        start = self.filled[b]
        self.filled[b] += size
        self._clusters[b] |= cluster
        seen = self._sources[b]
        for n in range(self.per_source):
            if not seen[n] & source:
                seen[n] |= source
                break
        room = self.capacity - self.filled[b]
        self._with_room[room].append(b)
        self._rooms |= 1 << room
        return b, start


def pack_lot(rows: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Pack the documents of one lot, largest first."""
    bins, out = Bins(capacity, per_source), []
    sources: dict = {}
    clusters = {c: 1 << i for i, (c, n) in enumerate(Counter(rows["cluster"].dropna()).items()) if n > 1}
    items = []
    for row, doc_id, size, source, cluster in zip(*(rows[c] for c in ("row", "doc_id", "size", "source", "cluster"))):
        source = sources.setdefault(None if pd.isna(source) else source, 1 << len(sources))
        whole = size // capacity
        items += [(capacity, row, doc_id, i, source, clusters.get(cluster, 0)) for i in range(whole)]
        if size % capacity:
            items.append((size % capacity, row, doc_id, whole, source, clusters.get(cluster, 0)))
    for size, _, doc_id, piece, source, cluster in sorted(items, key=lambda x: (-x[0], x[1], x[3])):
        b, start = bins.add(size, source, cluster)
        out.append((doc_id, piece, piece * capacity, size, b, start))
    names = [c.split()[0] for c in OUTPUT.split(", ")]
    frame = pd.DataFrame(out, columns=names[:-1])
    frame["bin_filled"] = [bins.filled[b] for b in frame["bin_id"]]
    frame["bin_id"] += int(rows["lot"].iloc[0]) << 32
    return frame.astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = 4) -> DataFrame:
    """Assign every document (doc_id, size, source, cluster) to bins of ``capacity``.

    Output, one row for each piece: doc_id, piece, piece_start and piece_size (the part of the
    document), bin_id, bin_start (where it starts in the bin), bin_filled (the bin's total).
    A document longer than a bin fills whole bins and leaves a remainder. One without size
    (null or 0) takes no room: its row has no bin. A null source is a source; a null cluster
    conflicts with nothing. Repeated rows are packed each. No rows give no rows; further
    columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
        "source",
        F.col("cluster").cast("string"),
    )
    # Stored once, so that a row keeps its number and lot whatever is computed again.
    rows = stage(rows, "packing-rows")
    lots = max(1, math.ceil(rows.count() / LOT))
    dealt = rows.where("size > 0").withColumn("lot", F.pmod(F.xxhash64("row"), F.lit(lots)))
    packed = dealt.groupBy("lot").applyInPandas(lambda lot: pack_lot(lot, capacity, per_source), OUTPUT)
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("bin_id", "bigint"), ("bin_start", "int"), ("bin_filled", "int"))]
    empty = rows.where("size = 0").select(
        "doc_id", F.lit(0).alias("piece"), F.lit(0).cast("bigint").alias("piece_start"), F.col("size").alias("piece_size"), *nothing
    )
    return packed.unionByName(empty)
