"""Token counts by section of a document.

A whole document is encoded once, because encoding its parts one by one gives
other tokens at their edges.  The byte lengths of its tokens give each token's
span, and an interval join with the section spans says which section a token
belongs to.  A token that crosses a boundary goes wholly to one section, by
``crossing``: ``"first"``, the section of its first byte, or ``"last"``, that
of its last byte.  So the counts of a document's sections always add up to the
document's count.

Sections are the paragraphs of a text: runs of lines that end at a line break,
the break included.  Sections of no bytes don't occur.

Defined results: a null or empty text has no section and gives no row in
``section_counts`` and 0 in ``document_counts``; repeated rows are counted one
by one; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tallyhouse.llm.byte_pairs import PATTERN, read_ranks

# The split pattern without its look-ahead, which makes a search about a quarter slower.  It only matters in
# white space before a word: all but the last character of it are a match of their own.
PLAIN = PATTERN.replace(r"|\s+(?!\S)", "")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEFORE_LAST = re.compile(f"[{SPACE}]+(?=[{SPACE}][^{SPACE}])")

_LOADED: dict[tuple[str, str], tuple[tiktoken.Encoding, np.ndarray]] = {}


def encoding(ranks_path: str, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file and the byte length of each token, read once in each Python process."""
    if (ranks_path, pattern) not in _LOADED:
        ranks = read_ranks(ranks_path)
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _LOADED[ranks_path, pattern] = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}),
            sizes,
        )
    return _LOADED[ranks_path, pattern]


def n_tokens(text: str, plain: tiktoken.Encoding) -> int:
    """Tokens of a whole text, by an encoding with the ``PLAIN`` pattern."""
    total = start = 0
    for space in BEFORE_LAST.finditer(text):
        total += len(plain.encode_ordinary(text[start : space.end()]))
        start = space.end()
    return total + len(plain.encode_ordinary(text[start:]))


def attribute(sizes: np.ndarray, ends: np.ndarray, crossing: str = "first") -> np.ndarray:
    """Tokens of each section, from the tokens' byte lengths and the sections' end offsets."""
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")
    after = np.cumsum(sizes)
    at = after - sizes if crossing == "first" else after - 1
    return np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(ends))


def section_ends(raw: bytes) -> np.ndarray:
    """End offsets of the lines of a text, their line breaks included."""
    ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
    return ends if raw.endswith(b"\n") or not raw else np.append(ends, len(raw))


def section_counts(
    docs: DataFrame, ranks_path: str, crossing: str = "first", key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row for each section: ``key``, ``section`` (from 1), ``start_byte``, ``end_byte``, ``n_tokens``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, sizes = encoding(ranks_path)
        for batch in batches:
            keys, sections, starts, stops, counts = [], [], [], [], []
            for at, text in enumerate(batch["text"]):
                if not text:
                    continue
                ends = section_ends(text.encode())
                keys.append(np.full(len(ends), at))
                sections.append(np.arange(1, len(ends) + 1))
                starts.append(np.append(0, ends[:-1]))
                stops.append(ends)
                counts.append(attribute(sizes[encode.encode_ordinary(text)], ends, crossing))
            if keys:
                yield pd.DataFrame(
                    {
                        key: batch[key].to_numpy()[np.concatenate(keys)],
                        "section": np.concatenate(sections),
                        "start_byte": np.concatenate(starts),
                        "end_byte": np.concatenate(stops),
                        "n_tokens": np.concatenate(counts),
                    }
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text_col].alias("text")).mapInPandas(
        run, f"`{key}` {kind}, section long, start_byte long, end_byte long, n_tokens long"
    )


def with_document_counts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, with the tokens of the whole text as ``n_tokens``."""
    others = [name for name in docs.columns if name not in (text_col, "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, _ = encoding(ranks_path, PLAIN)
        for batch in batches:
            # One text at a time becomes a Python string; a batch may hold thousands of long ones.
            texts = (text.as_py() for text in batch[text_col])
            counts = [n_tokens(text, plain) if text else 0 for text in texts]
            yield batch.select(others).append_column("n_tokens", pa.array(counts, pa.int64()))

    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)
    return docs.select(*(f"`{name}`" for name in (*others, text_col))).mapInArrow(run, f"{schema}, n_tokens long")
