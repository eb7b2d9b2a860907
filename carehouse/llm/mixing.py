"""Mix documents of several sources towards target sizes.

A document may belong to several sources. Documents are summed by their set of sources;
a minimum-cost flow sends the words of each set to the quotas of its sources. Using a set
once costs nothing, repeating it costs more the more it is repeated, so repetition is
spread out and used only where unseen words don't fill the quotas. The flow network has a
node for each set and each source: it depends on how sources overlap, not on the corpus.

Which documents a set gives is drawn by a seeded hash of their ids: all below a cut, and
near the cut those that fit the rest. Sums by hash range find the cut, so a source that
holds most of the corpus is never gathered or sorted in one task.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.session import WorkArea, stage

RANGE_BITS = 12
#: Documents beside the cut from which the last ones are chosen.
CHOICE = 1000


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Split ``share`` of all words among the sources by weight, none above ``most`` times its size.

    Sources in code point order, null last, take the weights in turn. What a source can't
    take goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, rest = {}, set(names), share * sum(sizes.values())
    while open_:
        unit = max(rest, 0) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else weight[s] * unit
            rest -= targets[s]
        open_ -= full or open_
    return targets


def route_words(
    patterns: dict[tuple, int], quotas: dict[str | None, int], most: float, step: float = 0.25
) -> dict[tuple, int]:
    """Words to take from each set of sources, by minimum-cost flow to the sources' quotas.

    ``patterns`` maps a set of sources to its words. The price of a set rises with every
    ``step`` of repetition; all paths of one price are used up before dearer ones open.
    """
    room = {p: 0 for p in patterns}  # what may still leave each set at the present price
    left = dict(quotas)
    flow: dict[tuple, dict] = {p: defaultdict(int) for p in patterns}
    feeds = defaultdict(list)
    for p in patterns:
        for s in p:
            feeds[s].append(p)
    opened, level = {p: 0 for p in patterns}, 1.0
    while True:
        for p, words in patterns.items():
            room[p] += int(words * level) - opened[p]
            opened[p] = int(words * level)
        while path := _augmenting_path(room, left, flow, feeds):
            amount = min([room[path[0]], left[path[-1]], *(flow[b][a] for a, b in zip(path[1::2], path[2::2]))])
            room[path[0]] -= amount
            left[path[-1]] -= amount
            for a, b in zip(path[::2], path[1::2]):
                flow[a][b] += amount
            for a, b in zip(path[1::2], path[2::2]):
                flow[b][a] -= amount
        if level >= most:
            return {p: sum(flow[p].values()) for p in patterns}
        level = min(most, level + step)


def _augmenting_path(room, left, flow, feeds) -> list | None:
    """A path set, source, set, ... source that can carry more words; found breadth first."""
    came = {("set", p): None for p in room if room[p] > 0}
    queue = deque(came)
    while queue:
        kind, x = node = queue.popleft()
        if kind == "source" and left.get(x, 0) > 0:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        near = [("source", s) for s in x] if kind == "set" else [("set", p) for p in feeds[x] if flow[p][x] > 0]
        for other in near:
            if other not in came:
                came[other] = node
                queue.append(other)
    return None


def _fitting(rows: pd.DataFrame) -> pd.DataFrame:
    """Of the documents at the cut of one set, those whose sizes add up to nearest its rest.

    Bit n of a whole number says that some documents hold n words together. Sums are told
    apart to a 2^18th of the rest; of equal choices the documents drawn first are taken.
    """
    rows = rows.sort_values("draw")
    unit = max(1, int(rows["gap"].iloc[0]) >> 18)
    gap, sizes = int(rows["gap"].iloc[0]) // unit, [int(s) // unit for s in rows["size"]]
    within = (1 << (2 * gap + 1)) - 1  # larger sums are further off than none
    reached = [1]
    for size in sizes:
        reached.append(reached[-1] | ((reached[-1] << size) & within if size <= 2 * gap else 0))
    below = (reached[-1] & ((1 << (gap + 1)) - 1)).bit_length() - 1
    more = reached[-1] >> (gap + 1)
    above = gap + (more & -more).bit_length()
    total = above if more and above - gap < gap - below else below
    taken = []
    for i in reversed(range(len(sizes))):
        if not reached[i] >> total & 1:
            taken.append(rows["draw"].iloc[i])
            total -= sizes[i]
    return pd.DataFrame({"pattern": rows["pattern"].iloc[0], "draw": taken, "extra": 1})


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add to every document how often the mix takes it, and its size.

    ``docs`` has doc_id, size (a count of words or tokens) and sources (array of strings; a
    null source is one of its own). The sources together get ``share`` of all words, split
    by ``weights``; no source more than ``most`` times its size and no document more than
    ``most`` copies. Adds copies, and source_size and target of the document's first source.

    The draw depends on ``seed`` and doc_id alone: reruns agree, and rows that share an id
    are taken alike. A null or empty list of sources counts as a null source; a null size
    as 0. No rows give no rows; other columns stay, whatever their names.
    """
    spark = docs.sparkSession
    own = F.when(F.size("sources") > 0, F.col("sources")).otherwise(F.array(F.lit(None).cast("string")))
    # With nulls shown, different sets are different texts.
    as_text = F.to_json(F.array_sort(F.array_distinct(own)))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    range_ = F.shiftrightunsigned("draw", 64 - RANGE_BITS)
    size = F.coalesce("size", F.lit(0)).cast("bigint")
    with WorkArea(spark, "mixing") as area:
        drawn = docs.select(as_text.alias("pattern"), draw.alias("draw"), size.alias("size"))
        sums = drawn.groupBy("pattern", range_.alias("range")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")
        )
        sums = area.stage(sums, "sums")
        patterns = {r[0]: r[1] for r in sums.groupBy("pattern").agg(F.sum("words")).collect()}
        members = {p: tuple(json.loads(p)) for p in patterns}
        sizes: dict[str | None, int] = defaultdict(int)
        for p, words in patterns.items():
            for s in members[p]:
                sizes[s] += words
        # Words that count for several sources are shared out once.
        total = sum(patterns.values()) / max(1, sum(sizes.values()))
        targets = source_targets(sizes, weights, share * total, most)
        routed = route_words(
            {members[p]: words for p, words in patterns.items()}, {s: round(t) for s, t in targets.items()}, most
        )
        plan = []
        for p, words in patterns.items():
            whole, rest = divmod(routed[members[p]], words) if words else (0, 0)
            plan.append((p, whole, rest))
        plan = spark.createDataFrame(plan, "pattern string, whole bigint, rest bigint")

        # Where the running sum by range passes the rest: at most 2^RANGE_BITS rows a set.
        upto = Window.partitionBy("pattern").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        running = sums.select("*", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"{c}_before") for c in ("words", "rows")])
        running = running.join(F.broadcast(plan), "pattern")
        cuts = running.where("words_before + words > rest").groupBy("pattern").agg(
            F.min("range").alias("cut"), F.min("words_before").alias("below"), F.min("rows_before").alias("passed")
        )
        cuts = area.stage(cuts, "cuts")
        near = running.join(F.broadcast(cuts), "pattern")
        near = near.where((F.col("range") >= F.col("cut")) & (F.col("rows_before") - F.col("passed") < CHOICE))
        near = near.groupBy("pattern").agg(F.max("range").alias("last"), F.first(F.col("rest") - F.col("below")).alias("gap"), F.first("cut").alias("cut"))
        choice = drawn.join(F.broadcast(near), "pattern").where(range_.between(F.col("cut"), F.col("last")) & (F.col("gap") > 0))
        choice = choice.groupBy("pattern", "draw").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
        extra = choice.groupBy("pattern").applyInPandas(_fitting, "pattern string, draw bigint, extra int")
        extra = stage(extra, "mixing-extra")
        # A set whose rest reaches to the end of its documents has no cut: all are below it.
        table = [
            (r["pattern"], r["whole"], r["cut"], sizes[members[r["pattern"]][0]], float(targets[members[r["pattern"]][0]]))
            for r in plan.join(cuts, "pattern", "left").collect()
        ]
    names = "pattern string, whole bigint, cut bigint, source_size bigint, target double"
    table = spark.createDataFrame(table, names)
    doc = F.struct(docs.drop("copies", "source_size", "target")["*"]).alias("doc")
    out = docs.select(doc, as_text.alias("pattern"), draw.alias("draw")).join(F.broadcast(table), "pattern")
    out = out.join(extra, ["pattern", "draw"], "left")
    below = range_ < F.coalesce("cut", F.lit(2**RANGE_BITS))
    copies = F.col("whole") + F.when(below, 1).otherwise(F.coalesce("extra", F.lit(0)))
    return out.select("doc.*", "source_size", "target", F.least(copies, F.lit(most)).cast("int").alias("copies"))
