"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the tokenizer's pattern and each match is encoded on its
own.  A match that is no token itself is merged with the help of a segment
tree over its byte positions: every node holds the lowest pair rank below it,
the leftmost one on ties, so each merge reads the root and updates the two
live neighbours in logarithmic time.  A very long match (a run of letters
without a space) therefore costs n log n steps, not n squared.  Short matches
are merged many at a time: their trees are the rows of one array.

Defined results: a null or empty text has no ids and decodes to no bytes;
repeated rows are encoded one by one; other columns do not matter; an empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = 1 << 62
LONGEST_ROW = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes by rank, from a file of base64 tokens and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encodes and decodes with one rank table; keeps the results of up to ``remember`` distinct matches."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, remember: int = 150_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = regex.compile(pattern).findall
        self.remember = remember
        self.known: dict[str, tuple[str, int, bytes]] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one match."""
        ranks, n = self.ranks, len(piece)
        if n == 0:
            return []
        if piece in ranks:
            return [ranks[piece]]
        leaves = 1 << (n - 1).bit_length()
        tree = [NONE] * (2 * leaves)
        # A leaf holds rank * n + position, so the minimum is also the leftmost.
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                tree[leaves + i] = rank * n + i
        for k in range(leaves - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int, value: int) -> None:
            k = leaves + i
            while tree[k] != value:
                tree[k] = value
                k >>= 1
                if not k:
                    return
                a, b = tree[2 * k], tree[2 * k + 1]
                value = a if a < b else b

        while tree[1] != NONE:
            left = tree[1] % n
            right = ends[left]
            end = ends[left] = ends[right]
            put(right, NONE)
            if end < n:
                before[end] = left
                rank = ranks.get(piece[left : ends[end]])
                put(left, NONE if rank is None else rank * n + left)
            else:
                put(left, NONE)
            if (first := before[left]) >= 0:
                rank = ranks.get(piece[first:end])
                put(first, NONE if rank is None else rank * n + first)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return ids

    def _pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank * width + position of each pair of tokens, NONE where they don't merge."""
        pair = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[found] == pair) & (right >= 0), self.merged[found] * width + at, NONE)

    def merge_rows(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of many short matches at once, a tree in each row."""
        sizes = np.array([len(piece) for piece in pieces])
        width = int(sizes.max())
        leaves = 1 << max(1, (width - 1).bit_length())
        column, rows = np.arange(width + 1), np.arange(len(pieces))
        text = np.frombuffer(b"".join(piece.ljust(width + 1, b"\0") for piece in pieces), np.uint8)
        token = np.where(column < sizes[:, None], self.bytes[text.reshape(len(pieces), width + 1)], -1)
        tree = np.full((len(pieces), 2 * leaves), NONE)
        tree[:, leaves : leaves + width] = self._pair_keys(token[:, :-1], token[:, 1:], column[:-1], width)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.minimum(column + 1, width), (len(pieces), 1))
        before = np.tile(column - 1, (len(pieces), 1))

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            k = leaves + at
            tree[row, k] = value
            while k[0] > 1:
                k = k >> 1
                tree[row, k] = np.minimum(tree[row, 2 * k], tree[row, 2 * k + 1])

        while len(rows := rows[tree[rows, 1] != NONE]):
            lowest = tree[rows, 1]
            left = lowest % width
            right = after[rows, left]
            end = after[rows, right]
            token[rows, left], token[rows, right] = lowest // width, -1
            after[rows, left], before[rows, end] = end, left
            put(rows, right, NONE)
            put(rows, left, self._pair_keys(token[rows, left], token[rows, end], left, width))
            led = left > 0
            if led.any():
                row, at = rows[led], before[rows, left][led]
                put(row, at, self._pair_keys(token[row, at], token[row, left[led]], at, width))
        live = token >= 0
        ids, ends = token[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, text: str | None) -> list[int]:
        return [i for piece in self.find(text or "") for i in self.merge(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def learn(self, pieces: set[str]) -> None:
        """Encodes and decodes the matches that are not known yet."""
        known, ranks, rows = self.known, self.ranks, []
        if len(known) > self.remember:
            known.clear()
        for piece in pieces - known.keys():
            raw = piece.encode()
            if raw in ranks or len(raw) > LONGEST_ROW:
                known[piece] = self._result(self.merge(raw))
            else:
                rows.append((len(raw), raw, piece))
        rows.sort()
        for start in range(0, len(rows), 4096):
            some = rows[start : start + 4096]
            for (_, _, piece), ids in zip(some, self.merge_rows([raw for _, raw, _ in some]), strict=True):
                known[piece] = self._result(ids)

    def _result(self, ids: list[int]) -> tuple[str, int, bytes]:
        return ",".join(map(str, ids)), len(ids), self.decode(ids)

    def digests(self, texts: list[str | None], at_once: int = 1 << 22) -> Iterator[tuple[int, str, str]]:
        """For each text: number of ids, SHA-256 of the ids joined by commas, SHA-256 of the bytes they decode to.

        Works through about ``at_once`` characters of text at a time.
        """
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars < at_once):
                chars += len(texts[end] or "")
                end += 1
            matches = [self.find(text or "") for text in texts[start:end]]
            self.learn(set().union(*matches))
            for found in matches:
                pieces = [self.known[piece] for piece in found]
                ids = ",".join([piece[0] for piece in pieces])
                back = b"".join([piece[2] for piece in pieces])
                yield (
                    sum([piece[1] for piece in pieces]),
                    hashlib.sha256(ids.encode()).hexdigest(),
                    hashlib.sha256(back).hexdigest(),
                )
            start = end


_LOADED: dict[str, BytePairs] = {}


def loaded(path: str) -> BytePairs:
    """The encoder of a rank file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(read_ranks(path))
    return _LOADED[path]


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, ranks_path: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text: ``key``, ``ids``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = loaded(ranks_path)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "ids": [pairs.encode(text) for text in batch["text"]]})

    chosen = docs.select(docs[key], docs[text_col].alias("text"))
    return chosen.mapInPandas(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text: ``key``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = loaded(ranks_path)
        for batch in batches:
            found = pairs.digests(batch["text"].tolist())
            out = pd.DataFrame(list(found), columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, key, batch[key].to_numpy())
            yield out

    chosen = docs.select(docs[key], docs[text_col].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return chosen.mapInPandas(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
