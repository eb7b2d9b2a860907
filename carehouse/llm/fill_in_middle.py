"""Fill-in-the-middle examples: cut a text twice and move the middle to the end.

The two cuts fall between units: characters, words, sentences or lines. Each batch of texts
becomes one string over four character classes, held as a wavelet matrix (one bit vector with
running counts per class bit). The number of units that end before a position is the sum of the
ranks of the classes that end a unit, and bisection on that sum finds the position of a cut. So
a text of any length costs one pass to index and a few dozen lookups per cut.

Each document's draws come from a hash of its id, so that reruns cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

# Character classes: all else, blanks, line ends, sentence ends.
_OTHER, _BLANK, _LINE, _STOP = range(4)
# A unit is a stretch up to and with a character of one of these classes, or to the text's end.
UNITS = {
    "character": (_OTHER, _BLANK, _LINE, _STOP),
    "word": (_BLANK, _LINE),
    "sentence": (_LINE, _STOP),
    "line": (_LINE,),
}
_CLASSES = np.zeros(0x110000, np.uint8)
_CLASSES[[9, 11, 12, 13, 32, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]] = _BLANK
_CLASSES[[10, 0x85, 0x2028, 0x2029]] = _LINE
_CLASSES[[ord(c) for c in ".!?\u2026\u3002\uff01\uff1f"]] = _STOP

_TOGETHER = 1 << 22  # characters that are indexed together; a longer text is indexed alone


class BitRanks:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.zeros(len(self._words), np.int64)
        np.cumsum(np.bitwise_count(self._words[:-1]), out=self._before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """Counts of each of four symbols before any position of a string."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in (1, 0):
            bits = (symbols >> shift) & 1
            ones = bits.astype(bool)
            self._levels.append((shift, BitRanks(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, ranks, zeros in self._levels:
            if (symbol >> shift) & 1:
                start, at = zeros + ranks.ones(start), zeros + ranks.ones(at)
            else:
                start, at = start - ranks.ones(start), at - ranks.ones(at)
        return at - start


def cut_texts(texts: list[str], draws: np.ndarray, unit: str = "character") -> np.ndarray:
    """For each text its number of units and the positions of its two cuts, in code points.

    ``draws`` holds two whole numbers a text; each, modulo the number of units plus one, is the
    number of units before a cut.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _CLASSES[codes]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    matrix = WaveletMatrix(symbols)

    def ended(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in UNITS[unit])

    before = ended(starts)
    units = ended(ends) - before
    some = ends > starts
    units[some] += ~np.isin(symbols[ends[some] - 1], UNITS[unit])  # the last unit may lack its end
    found = [units]
    for wanted in np.sort(draws % (units[:, None] + 1), axis=1).T:
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = ended(middle) - before >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        found.append(low - starts)
    return np.stack(found, axis=1)


def _together(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts of a bounded total length, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > _TOGETHER:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def check_markers(markers: tuple[str, str, str]) -> None:
    """Raise if a marker could be found where none was put, such as half in a text."""
    for i, a in enumerate(markers):
        for j, b in enumerate(markers):
            overlap = any(a.endswith(b[:n]) for n in range(1, len(b)))
            if not a or (i != j and b in a) or overlap:
                raise ValueError(f"markers must not be empty, equal or overlap: {markers}")


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    id: str = "doc_id",
    unit: str = "character",
    seed: int = 1,
    rate: int = 90,
    suffix_first: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of them suffix first.

    Output, one row per row of ``docs``: row (a struct of all its columns, whatever their names),
    units, form, prefix_chars, middle_chars and output. Forms: ``psm`` is prefix, suffix, middle;
    ``spm`` is suffix, prefix, middle; ``plain`` is the text as it is, for the other texts, empty
    ones and those that hold a marker (lengths are null). A null text counts as empty, a null id
    as an empty one; rows with the same id and text are cut alike. An empty table gives no rows.
    """
    check_markers(markers)
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}")

    @F.pandas_udf("struct<units: bigint, first: bigint, second: bigint>")
    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        texts, draws = texts.tolist(), np.stack([one, two], axis=1).astype(np.int64)
        found = [cut_texts(texts[part], draws[part], unit) for part in _together(texts)]
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), np.int64), columns=["units", "first", "second"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("whole"), digest.alias("digest"))

    def draw(n: int) -> Column:
        return F.conv(F.substring("digest", 8 * n - 7, 8), 16, 10).cast("bigint")

    rows = rows.withColumn("cut", cuts("whole", draw(1), draw(2)))
    held = F.lit(False)
    for marker in markers:
        held = held | F.contains("whole", F.lit(marker))
    plain = (F.col("whole") == "") | held | (draw(3) % 100 >= rate)
    form = F.when(plain, "plain").when(draw(4) % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    rows = rows.select("row", "whole", F.col("cut.units").alias("units"), form.alias("form"), first.alias("first"), second.alias("second"))

    prefix = F.concat(F.lit(markers[0]), F.substr("whole", F.lit(1), F.col("first")))
    suffix = F.concat(F.lit(markers[1]), F.substr("whole", F.col("second") + 1))
    middle = F.concat(F.lit(markers[2]), F.substr("whole", F.col("first") + 1, F.col("second") - F.col("first")))
    moved = F.col("form") != "plain"
    return rows.select(
        "row",
        "units",
        "form",
        F.when(moved, F.col("first").cast("bigint")).alias("prefix_chars"),
        F.when(moved, (F.col("second") - F.col("first")).cast("bigint")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("whole"))
        .alias("output"),
    )


def restored_text(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def part(opening: str, closing: str | None) -> Column:
        before = F.substring_index(output, opening, 1)
        rest = F.substr(output, F.length(before) + len(opening) + 1)
        return F.substring_index(rest, closing, 1) if closing else rest

    p, s, m = markers
    return (
        F.when(form == "psm", F.concat(part(p, s), part(m, None), part(s, m)))
        .when(form == "spm", F.concat(part(p, m), part(m, None), part(s, p)))
        .otherwise(output)
    )
