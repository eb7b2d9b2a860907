"""Near-duplicate documents by DartMinHash signatures over weighted word shingles.

A document is the multiset of its runs of five words, a run's weight being how often it
occurs; two documents are near duplicates when the weighted Jaccard similarity of these
multisets is at least 0.8.

Each run owns a region as high as its weight on a time axis. Hashed darts fall into the
regions at the same places in every document; each dart carries one of ``SIGNATURE``
coordinates, and the earliest dart of a coordinate is its signature value. Two documents
agree in a coordinate with a probability equal to their similarity, and a signature costs
time in the number of runs plus the number of coordinates, not their product.

Joining: signatures are cut into bands; documents that share a band are candidates. Most
buckets of candidates hold copies of one text, so first one member is compared with all
others: a bucket of n gives n - 1 comparisons, not n squared. Linked documents merge into
groups. All texts of buckets that still hold several groups are then joined by their rarest
runs, of which any two similar texts have one in common. Lengths, places and parities rule
out pairs within the join, such as texts that share only a long passage, and never a similar
one. What remains is compared exactly, on the runs themselves. Exact copies are one text
throughout. A pair at the threshold shares no band about once in 20,000 cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carehouse.functions.joins import broadcast_if_small
from carehouse.llm.components import connected_components
from carehouse.session import WorkArea, send_small_batches, stage

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
MOST_BROADCAST = 4_000_000  # row hashes, 8 bytes each
SIGNATURE, BAND = 125, 5
#: Bits of a run by which its frequency is counted.
COUNTED_BITS = 18
#: Parities kept of a text's runs; a multiple of 64.
PARITIES = 1024
#: Runs of several texts whose signatures are computed together, about.
HASHED_AT_ONCE = 40_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))  # _BASE * _INVERSE = 1 in 64 bits
_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHIFTS = np.uint64(30), np.uint64(27), np.uint64(31)
# Chance of at most n darts in a unit cell (Poisson, mean 1), and the darts for each value of 16 random bits.
_DARTS_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])
_DARTS = np.searchsorted(_DARTS_AT_MOST, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int8)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> _SHIFTS[0])
    x *= _FACTORS[0]
    x ^= x >> _SHIFTS[1]
    x *= _FACTORS[1]
    x ^= x >> _SHIFTS[2]
    return x


@cache
def _in_words() -> np.ndarray:
    """For each code point whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on; kept for texts of ordinary length."""
    return _ordinary_powers(base)[:n] if n <= 1 << 14 else np.multiply.accumulate(np.full(n, base))


@cache
def _ordinary_powers(base: np.uint64) -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << 14, base))


def word_runs(text: str | None, words: int = RUN_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of every run of ``words`` lower-case words, repeats kept.

    Punctuation is left out. A text with fewer words is one run; one without words has none.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = _in_words()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    # A word's hash is a polynomial of its code points: the difference of two running sums, moved to power 1.
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    found = _mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(codes))[start])
    runs = np.zeros(max(1, len(found) - words + 1), np.uint64)
    for i in range(min(words, len(found))):
        runs = runs * _BASE + found[i : i + len(runs)]
    return np.sort(_mixed(runs))


def dart_signature(items: np.ndarray, weights: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates over the items' weighted regions."""
    return dart_signatures(items, weights, np.array([len(items)]), size)[0]


def dart_signatures(items: np.ndarray, weights: np.ndarray, counts: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """The signatures of several texts, one a row; ``counts`` says how many of the items each text has."""
    signature, filled = np.zeros(len(counts) * size, np.uint64), np.zeros(len(counts) * size, bool)
    text = np.repeat(np.arange(len(counts)), counts)
    # So many darts leave a coordinate without one in about one of ten documents.
    enough = size * (math.log(size) + 2) / np.maximum(np.bincount(text, weights, len(counts)), 1)
    start, span = np.zeros(len(counts), np.int64), np.ceil(enough).astype(np.int64)
    levels = np.ceil(weights).astype(np.int64)
    item, text = np.repeat(items, levels), np.repeat(text, levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    height = np.repeat(weights, levels) - level  # of the region within its unit cell
    cells = _mixed(item + level.astype(np.uint64) * _BASE)
    while len(cells):
        # Each cell at every time of its text's span.
        times = span[text]
        own = np.repeat(np.arange(len(cells)), times)
        at = np.arange(len(own)) - np.repeat(np.cumsum(times) - times - start[text], times)
        cell = _mixed(cells[own] ^ _mixed(np.arange(1, at.max() + 2, dtype=np.uint64))[at])
        n = _DARTS[cell >> np.uint64(48)]
        hit = np.flatnonzero(n)
        n = n[hit]
        which = np.repeat(hit, n)
        nth = np.arange(1, len(which) + 1) - np.repeat(np.cumsum(n) - n, n)
        dart = _mixed(cell[which] + nth.astype(np.uint64) * _BASE)
        place = _mixed(dart)
        inside = np.flatnonzero((place & np.uint64(0xFFFFFFFF)) * 2.0**-32 < height[own[which]])
        dart, which = dart[inside], which[inside]
        time = at[which] + (place[inside] >> np.uint64(32)) * 2.0**-32
        coordinate = text[own[which]] * size + (dart % np.uint64(size)).astype(np.int64)
        earliest = np.full(len(signature), np.inf)
        np.minimum.at(earliest, coordinate, time)
        first = (time == earliest[coordinate]) & ~filled[coordinate]
        signature[coordinate[first]] = dart[first]
        filled[coordinate] = True
        rest = ~filled.reshape(-1, size).all(axis=1)[text]
        cells, height, text = cells[rest], height[rest], text[rest]
        start, span = start + span, span * 2
    return signature.reshape(-1, size)


def bands(signature: np.ndarray, rows: int = BAND) -> np.ndarray:
    """One 64-bit value for each band of ``rows`` coordinates, the band's number included."""
    parts = signature.reshape(*signature.shape[:-1], -1, rows)
    out = np.arange(parts.shape[-2], dtype=np.uint64)
    for i in range(rows):
        out = _mixed(out * _BASE + parts[..., i])
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    if not len(a) or not len(b):
        return 0.0
    items, counts_a = np.unique(a, return_counts=True)
    others, counts_b = np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(items, others), len(items) - 1)
    shared = np.minimum(counts_a[at], counts_b)[items[at] == others].sum()
    return float(shared / (len(a) + len(b) - shared))


_LONGS = T.ArrayType(T.LongType())


def bands_of_texts(texts: Iterable[str | None]) -> list[np.ndarray]:
    """The bands of each text, none for one without words; short texts are hashed many at once."""
    out, waiting, size = [], [], 0

    def hash_waiting() -> None:
        items, weights = (np.concatenate(x) for x in zip(*waiting))
        counts = np.array([len(x) for x, _ in waiting])
        found = bands(dart_signatures(items, weights.astype(float), counts))
        out.extend(x if n else x[:0] for x, n in zip(found, counts))
        waiting.clear()

    for text in texts:
        runs = word_runs(text)
        waiting.append(np.unique(runs, return_counts=True))
        size += max(len(runs), 1000)
        if size > HASHED_AT_ONCE:
            hash_waiting()
            size = 0
    if waiting:
        hash_waiting()
    return out


@F.pandas_udf(_LONGS)
def _bands_of(texts: pd.Series) -> pd.Series:
    return pd.Series([x.view(np.int64) for x in bands_of_texts(texts)])


@F.pandas_udf(_LONGS)
def _runs_of(texts: pd.Series) -> pd.Series:
    return pd.Series([word_runs(text).view(np.int64) for text in texts])


@F.pandas_udf(T.DoubleType())
def _similarity_of(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)


def text_key() -> Column:
    """A 64-bit key of the text; null for a null or blank text, which is never a duplicate.

    Among n different texts about n^2 / 2^65 pairs share a key by chance.
    """
    return F.when(F.col("text").rlike(r"\S"), F.xxhash64("text"))


def _lengths_allow(least: float) -> Column:
    """Whether two texts (size, size_a) can be similar: the shorter has that share of the longer's runs."""
    return F.least("size", "size_a") >= least * F.greatest("size", "size_a")


def _parities_allow(least: float) -> Column:
    """Whether two texts (size, parities, size_a, parities_a) can be similar.

    Each run that only one of them has changes one parity, so no more differ than such runs.
    """
    differing = sum(F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("parities_a")[i])) for i in range(PARITIES // 64))
    return differing <= (1 - least) / (1 + least) * (F.col("size") + F.col("size_a")) + 1e-6


def _compare(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """The groups of those pairs (a, b) of text keys whose similarity is at least ``least``."""
    for side in ("b", "a"):
        pairs = pairs.join(runs.select(F.col("key").alias(side), F.col("runs").alias(f"runs_{side}")), side)
    return pairs.where(_similarity_of("runs_a", "runs_b") >= least).select("group_a", "group_b").distinct()


def numbered_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's runs, and an item for each: the nth occurrence of a run is an item of its own."""
    found, times = np.unique(runs.view(np.uint64), return_counts=True)
    nth = np.arange(len(runs)) - np.repeat(np.cumsum(times) - times, times)
    found = np.repeat(found, times)
    return found, _mixed(found + nth.astype(np.uint64) * _BASE)


def rarest_runs(runs: np.ndarray, items: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The rarest items, rarest first: so many that two similar texts have one in common.

    ``counts`` says how common runs are, by their first bits. Any counts give right results if
    all texts use the same.
    """
    common = counts[(runs >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)]
    return items[np.lexsort((items, common))[: len(runs) - math.ceil(least * len(runs) - 1e-6) + 1]]


def parities(items: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` shares of all items whether a text has an odd number of them."""
    odd = np.bincount((items % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _pairs_by_rarest_runs(area: WorkArea, texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts (key, group, runs) of different groups that can be similar."""
    place = F.shiftrightunsigned("run", 64 - COUNTED_BITS).alias("place")
    found = texts.select(F.explode("runs").alias("run")).groupBy(place).count().toPandas()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["place"]] = found["count"]
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf(T.StructType().add("items", _LONGS).add("parities", _LONGS))
    def summary(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            runs, items = numbered_runs(text)
            out.append((rarest_runs(runs, items, shared.value, least).view(np.int64), parities(items)))
        return pd.DataFrame(out, columns=["items", "parities"])

    texts = texts.select("key", "group", F.size("runs").alias("size"), summary("runs").alias("of"))
    texts = area.stage(texts.select("key", "group", "size", "of.*"), "rarest-runs")
    items = texts.select("key", "group", F.posexplode("items").alias("at", "item"))
    met = items.groupBy("item").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    items = items.join(met.select("item"), "item", "left_semi").drop("group")
    items = area.stage(items.join(texts.drop("items"), "key"), "common-runs")
    others = items.select([F.col(c).alias(f"{c}_a") for c in items.columns])
    # Common items are at most the first of them and all that follow it in either text.
    most = F.least(F.col("size") - F.col("at"), F.col("size_a") - F.col("at_a"))
    enough = most >= least / (1 + least) * (F.col("size") + F.col("size_a")) - 1e-6
    similar = F.expr("item = item_a and key_a < key and group != group_a") & _lengths_allow(least) & enough & _parities_allow(least)
    pairs = items.join(others, similar)
    return pairs.select(F.col("key_a").alias("a"), F.col("key").alias("b"), "group_a", F.col("group").alias("group_b")).distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (key, group, ...) with linked ones merged."""
    merged = groups.join(connected_components(links), F.col("group") == F.col("node"), "left")
    return merged.select([F.coalesce("component", "group").alias(c) if c == "group" else F.col(c) for c in groups.columns])


def linked_texts(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """The group of each text that shares a band with another one. Output: key, group."""
    spark = docs.sparkSession
    send_small_batches(spark)
    keyed = docs.select(text_key().alias("key"), "text").where("key is not null")
    with WorkArea(spark, "near-duplicates") as area:
        signatures = keyed.select("key", _bands_of("text").alias("bands")).dropDuplicates(["key"])
        banded = area.stage(signatures, "signatures").select("key", F.explode("bands").alias("band"))
        shared = banded.groupBy("band").agg(F.count("key").alias("n")).where("n > 1").select("band")
        shared = area.stage(banded.join(shared, "band"), "shared-bands")
        # Sent to all tasks when counted small, so that texts stay where they are.
        wanted = broadcast_if_small(shared.select("key").distinct())
        runs = keyed.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
        runs = area.stage(runs.select("key", _runs_of("text").alias("runs")), "runs")

        # In most buckets all members are copies of one text: comparing one with the rest settles them.
        groups = area.stage(runs.select("key", F.col("key").alias("group"), F.size("runs").alias("size")), "groups")
        members = shared.join(groups, "key")
        firsts = members.groupBy("band").agg(F.min("key").alias("a"), F.min_by("size", "key").alias("size_a"))
        pairs = members.join(firsts, "band").where(F.col("key") != F.col("a")).where(_lengths_allow(least))
        pairs = pairs.select("a", F.col("key").alias("b"), F.col("a").alias("group_a"), F.col("key").alias("group_b"))
        groups = area.stage(_merged(groups, area.stage(_compare(pairs.distinct(), runs, least), "links")), "groups")

        # Buckets that still hold several groups: all their texts are compared by their rarest runs.
        members = shared.join(groups.select("key", "group"), "key")
        mixed = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
        mixed = members.join(mixed.select("band"), "band", "left_semi").select("key", "group").distinct()
        mixed = area.stage(runs.join(mixed, "key"), "mixed")
        pairs = area.stage(_pairs_by_rarest_runs(area, mixed, least), "pairs")
        links = area.stage(_compare(pairs, runs, least), "links")
        return stage(_merged(groups, links).select("key", "group"), "near-duplicates")


def near_duplicate_groups(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Group the documents (doc_id, text) that are copies or near copies of each other.

    Output, one row per input row: doc_id, group_id (the smallest doc_id of the group),
    group_rows, kept (doc_id = group_id). A document with a null or blank text is a group
    of its own. Null ids count as the largest; repeated rows share a group; an empty table
    gives no rows; further columns are ignored.
    """
    groups = linked_texts(docs, least)
    keyed = docs.select("doc_id", text_key().alias("key"))
    compared = keyed.where("key is not null").join(groups, "key", "left")
    compared = compared.select("doc_id", F.coalesce("group", "key").alias("group"))
    sizes = compared.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_rows"))
    grouped = compared.join(sizes, "group").select("doc_id", "group_id", "group_rows")
    alone = keyed.where("key is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_rows"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_duplicates(docs: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    All columns stay as they are, whatever their names. Documents with a null or blank text all
    stay. The texts themselves are only shuffled if more rows go than can be broadcast.
    """
    groups = linked_texts(docs, least)
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select("doc_id", text_key().alias("key"), row.alias("row"))
    rows = keyed.where("key is not null").join(groups, "key", "left")
    # Rows that are exactly alike share a hash; one of them stays.
    counted = rows.groupBy(F.coalesce("group", "key").alias("group"), "doc_id", "row").agg(F.count(F.lit(1)).alias("times"))
    counted = stage(counted, "grouped-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    picked = counted.groupBy("group").agg(F.min_by(F.struct("row", "times"), order).alias("pick")).select("pick.*")
    dropped = stage(counted.select("row").join(picked.select("row"), "row", "left_anti"), "dropped-rows")
    repeated = stage(picked.where("times > 1").select("row"), "repeated-rows")

    marked = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    kept = marked.join(broadcast_if_small(dropped, MOST_BROADCAST), "row", "left_anti")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated, MOST_BROADCAST)
        once = kept.join(repeated, "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc"))
        kept = kept.join(repeated, "row", "left_anti").unionByName(once)
    return kept.select("doc.*")
