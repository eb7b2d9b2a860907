"""Token counts that stay right when documents are edited, without encoding them again.

Each document keeps a segment tree: its leaves are stretches of about ``LEAF`` words with
their characters and tokens, inner nodes hold the sums of the two below, the root the total.
An edit re-encodes only the leaves it touches and one on each side, spreads their words evenly
over the same leaves, and corrects the sums on the way to the root. Leaves that would hold more
than twice ``LEAF`` words get new ones beside them, so an edit costs the same after any number of
earlier ones.

Byte-level BPE first splits a text into words and never merges across them, and every white
space after another character starts a new word. Leaves end at such places, so the count of a
text is the sum over its leaves whatever stands beside them.
"""

from __future__ import annotations

import base64
import itertools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF = 64
#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
TREE = T.StructType([T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("chars", "tokens")])


def _spread(pieces: np.ndarray, leaves: int) -> np.ndarray:
    """Sums over consecutive pieces, dealt out evenly to so many leaves."""
    bounds = np.arange(leaves + 1) * len(pieces) // max(leaves, 1)
    return np.diff(np.concatenate([[0], np.cumsum(pieces)])[bounds]).astype(np.int32)


def _sums(leaves: np.ndarray) -> np.ndarray:
    """The tree over the leaves' tokens: node i has children 2i and 2i + 1, node 1 the total."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = np.zeros(2 * width, np.int32)
    sums[width : width + len(leaves)] = leaves
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return sums


class TokenCounter:
    """Counts tokens word by word, remembering up to ``remember`` words."""

    def __init__(self, ranks: bytes, remember: int = 100_000):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._known: dict[str, int] = {}
        self._remember = remember

    def pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of each piece of a text that is encoded on its own."""
        found, known = _PIECE.findall(text), self._known
        if len(known) > self._remember:
            known.clear()
        for piece in set(itertools.filterfalse(known.__contains__, found)):
            known[piece] = len(self._encoding.encode_ordinary(piece))
        n = len(found)
        return np.fromiter(map(len, found), np.int32, n), np.fromiter(map(known.__getitem__, found), np.int32, n)

    def tree(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each leaf, and the tree of token sums."""
        chars, tokens = self.pieces(text or "")
        return _spread(chars, -(-len(chars) // LEAF)), _sums(_spread(tokens, -(-len(tokens) // LEAF)))

    def edit(self, text: str, chars: np.ndarray, sums: np.ndarray, edits: list[tuple]) -> tuple:
        """Apply edits (start, end, new text), in order and apart, to a text and its tree.

        Returns the new text, its leaves' characters and sums, and how many characters were
        encoded.
        """
        chars, sums = chars.copy(), sums.copy()
        if not len(chars):
            text = "".join(new for _, _, new in edits)
            return text, *self.tree(text), len(text)
        ends = np.cumsum(chars)
        last = len(chars) - 1
        stretches: list[list] = []  # first leaf, last leaf, edits
        for start, end, new in edits:
            a = max(0, min(last, int(np.searchsorted(ends, start, "right"))) - 1)
            b = min(last, int(np.searchsorted(ends, end, "right")) + 1)
            while a and not chars[a]:  # emptied by an earlier edit
                a -= 1
            while b < last and not chars[b]:
                b += 1
            if stretches and a <= stretches[-1][1] + 1:
                stretches[-1][1] = max(b, stretches[-1][1])
                stretches[-1][2].append((start, end, new))
            else:
                stretches.append([a, b, [(start, end, new)]])
        out, at, encoded, width = [], 0, 0, len(sums) // 2
        grown = []  # first leaf, last leaf, characters and tokens of the more leaves that replace them
        for a, b, some in stretches:
            first, stop = int(ends[a] - chars[a]), int(ends[b])
            parts, here = [], first
            for start, end, new in some:
                parts += [text[here:start], new]
                here = end
            fresh = "".join([*parts, text[here:stop]])
            out += [text[at:first], fresh]
            at = stop
            encoded += len(fresh)
            sizes, tokens = self.pieces(fresh)
            leaves = b - a + 1
            if len(sizes) > 2 * LEAF * leaves:
                leaves = -(-len(sizes) // LEAF)
                grown.append((a, b, _spread(sizes, leaves), _spread(tokens, leaves)))
                continue
            chars[a : b + 1] = _spread(sizes, leaves)
            changes = _spread(tokens, leaves) - sums[width + a : width + b + 1]
            for leaf, change in zip(range(width + a, width + b + 1), changes.tolist()):
                while leaf and change:
                    sums[leaf] += change
                    leaf //= 2
        if grown:
            tokens = sums[width : width + len(chars)]
            for a, b, more_chars, more_tokens in reversed(grown):
                chars = np.concatenate([chars[:a], more_chars, chars[b + 1 :]])
                tokens = np.concatenate([tokens[:a], more_tokens, tokens[b + 1 :]])
            sums = _sums(tokens)
        return "".join([*out, text[at:]]), chars, sums, encoded


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(ranks: bytes) -> TokenCounter:
    """The counter of this Python worker, kept between tasks with the words it knows."""
    key = hash(ranks)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(ranks)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add n_tokens and token_tree (to keep beside the text) to documents with a ``text``.

    ``ranks_path`` is a byte-pair rank file. A null text counts as empty. Columns that are
    already named so are replaced; others stay as they are.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(ranks)
        return pd.DataFrame([counter.tree(t) for t in texts], columns=["chars", "tokens"])

    return docs.withColumn("token_tree", trees("text")).withColumn("n_tokens", F.col("token_tree.tokens")[1])


def recount_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``edits`` to counted documents and update their counts.

    ``edits`` is an array of (start, end, text): characters from start to end (from 0, end
    excluded) give way to the text. Edits are taken in order; one that overlaps an earlier one
    or lies outside the text is cut to what is left. Adds new_text, new_token_tree, new_n_tokens
    and encoded_chars, the characters encoded again; columns already named so are replaced, all
    others stay. A null ``edits`` changes nothing; a null text counts as empty. An empty table
    gives an empty one.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    fields = [
        T.StructField("new_text", T.StringType()),
        T.StructField("new_token_tree", TREE),
        T.StructField("encoded_chars", T.LongType()),
    ]

    @F.pandas_udf(T.StructType(fields))
    def update(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        counter, out = _counter(ranks), []
        for text, chars, sums, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            text, clean, at = text or "", [], 0
            for e in sorted(changes if changes is not None else [], key=lambda e: (e["start"], e["end"])):
                start = min(max(e["start"], at), len(text))
                at = min(max(e["end"], start), len(text))
                clean.append((start, at, e["text"] or ""))
            text, chars, sums, n = counter.edit(text, np.asarray(chars), np.asarray(sums), clean)
            out.append((text, {"chars": chars, "tokens": sums}, n))
        return pd.DataFrame(out, columns=[f.name for f in fields])

    kept = docs.drop("new_text", "new_token_tree", "new_n_tokens", "encoded_chars")
    found = kept.select(F.struct("*").alias("row"), update("text", "token_tree", "edits").alias("new"))
    return found.select("row.*", "new.*", F.col("new.new_token_tree.tokens")[1].alias("new_n_tokens"))
