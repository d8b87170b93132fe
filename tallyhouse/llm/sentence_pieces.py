"""SentencePiece encoding and decoding of whole texts.

The model marks every space and the start of a text.  No piece of a usual
model has anything before a marker, so no merge ever crosses from one marked
word into the next, and a text's ids are those of its marked words in order.
Each distinct marked word is therefore segmented once and kept in a table; the
ids of a text are joined from it word by word.  The table belongs to a Python
worker and covers all the documents it reads, so nothing is shuffled, and it
starts anew after ``remember`` words, so that its size does not follow the data.

Where a model has pieces that cross a marker, or rewrites characters, the whole
text is segmented as one word.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows are encoded one by one; other columns do not matter; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm.hashing import portions

MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*").findall
# Characters that normalisation rules would change, between spaces that some models drop.
PROBE = " ﬁ  Å "


class SentencePieces:
    """Encodes and decodes with one model; keeps the ids of up to ``remember`` distinct marked words."""

    def __init__(self, path: str, remember: int = 300_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        plain = self.model.normalize(PROBE) == MARK + PROBE.replace(" ", MARK)
        self.by_word = plain and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.remember = remember
        self.known: dict[str, tuple[int, ...]] = {}
        self.digits = [str(i) for i in range(self.model.get_piece_size())]

    def words(self, text: str) -> list[str]:
        """The marked words of a text."""
        if not text:
            return []
        marked = MARK + text.replace(" ", MARK)
        return WORD(marked) if self.by_word else [MARK + text]

    def learn(self, words: set[str]) -> None:
        """Segments the marked words that are not in the table yet."""
        if len(self.known) > self.remember:
            self.known.clear()
        new = list(words - self.known.keys())
        # The model puts the first marker before a word itself, but not before an empty one.
        found = self.model.encode([word[1:] for word in new], num_threads=1)
        self.known.update(zip(new, map(tuple, found), strict=True))
        if MARK in words:
            self.known[MARK] = (self.model.piece_to_id(MARK),)

    def encode(self, texts: list[str | None], at_once: int = 1 << 22) -> Iterator[list[int]]:
        """The ids of each text; about ``at_once`` characters are split at a time."""
        for part in portions([len(text or "") for text in texts], at_once):
            split = [self.words(text or "") for text in texts[part]]
            self.learn(set().union(*split))
            for words in split:
                yield list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


_LOADED: dict[str, SentencePieces] = {}


def loaded(path: str) -> SentencePieces:
    """The encoder of a model file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = SentencePieces(path)
    return _LOADED[path]


def default_model(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(docs: DataFrame, model_path: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every text: ``key``, ``ids``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "ids": list(loaded(model_path).encode(batch["text"].tolist()))})

    chosen = docs.select(docs[key], docs[text_col].alias("text"))
    return chosen.mapInPandas(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, model_path: str, key: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every row of ids: ``key``, ``text``; null ids give an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = loaded(model_path).decode
        for batch in batches:
            texts = ["" if ids is None else decode([int(i) for i in ids]) for ids in batch["ids"]]
            yield pd.DataFrame({key: batch[key], "text": texts})

    chosen = rows.select(rows[key], rows[ids_col].alias("ids"))
    return chosen.mapInPandas(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, text string")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digests(docs: DataFrame, model_path: str, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text and decodes its ids: ``key``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model_path)
        for batch in batches:
            rows = [
                (len(ids), sha256(",".join(map(pieces.digits.__getitem__, ids))), sha256(pieces.decode(ids)))
                for ids in pieces.encode(batch["text"].tolist())
            ]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, key, batch[key].to_numpy())
            yield out

    chosen = docs.select(docs[key], docs[text_col].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return chosen.mapInPandas(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
