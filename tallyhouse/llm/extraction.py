"""Main text of web pages.

A page is read as a sequence of text blocks.  A bidirectional LSTM sees each
block's element path and hashed words together with all blocks before and
after it, and says whether the block belongs to the article or to what
surrounds it (menus, headers, footers, sidebars, notices, adverts, forms and
reader comments).  The network is small and is trained in numpy on made-up
pages, with a fixed seed, before the pages are read.

Defined results: a null or empty page, or one without an article, has an empty
text of length 0; repeated pages give equal texts; nothing is cut off,
however long the page; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import Block, blocks
from tallyhouse.llm.example_pages import MAIN, PageMaker

PATH, WORDS = 160, 24
WIDTH = 2 * PATH + WORDS + 4


@lru_cache(100_000)
def _slot(word: str, size: int) -> int:
    return crc32(word.encode()) % size


@lru_cache(20_000)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """All elements of a path, then the innermost two on their own."""
    out = np.zeros(2 * PATH, np.float32)
    for names in path:
        for name in names:
            out[_slot(name, PATH)] = 1
    for names in path[-2:]:
        for name in names:
            out[PATH + _slot(name, PATH)] = 1
    return out


def vectors(page: list[Block]) -> np.ndarray:
    out = np.zeros((len(page), WIDTH), np.float32)
    for row, block in zip(out, page, strict=True):
        words = block.text.split()
        row[: 2 * PATH] = _path_vector(block.path)
        counts = np.bincount([_slot(word, WORDS) for word in words], minlength=WORDS)
        row[2 * PATH : 2 * PATH + WORDS] = counts / len(words)
        row[-4:] = np.log1p(len(words)) / 5, block.linked, len(block.path) / 10, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        random, self.hidden = np.random.default_rng(seed), hidden
        self.weights = {}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = random.normal(0, 0.1, (WIDTH, 4 * hidden)).astype(np.float32)
            self.weights[f"{side}_own"] = random.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.2, 2 * hidden).astype(np.float32)
        self.weights["out_in"] = np.zeros(WIDTH, np.float32)

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (pages, blocks, hidden) of one direction."""
        n, length, _ = x.shape
        size, own = self.hidden, self.weights[f"{side}_own"]
        inputs = x @ self.weights[f"{side}_in"]
        h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
        out = np.zeros((n, length, size), np.float32)
        for t in range(length) if side == "ahead" else range(length - 1, -1, -1):
            gates = inputs[:, t] + h @ own
            i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
            g, live = np.tanh(gates[:, 3 * size :]), mask[:, t, None]
            after = f * c + i * g
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, after))
            h, c = live * o * np.tanh(after) + (1 - live) * h, live * after + (1 - live) * c
            out[:, t] = h
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run("ahead", x, mask), self._run("back", x, mask)], axis=2)
        return states @ self.weights["out"] + x @ self.weights["out_in"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        size, kept = self.hidden, {"ahead": [], "back": []}
        states = np.concatenate([self._run(side, x, mask, kept[side]) for side in kept], axis=2)
        off = (_sigmoid(states @ self.weights["out"] + x @ self.weights["out_in"]) - wanted) * mask / mask.sum()
        found = {"out": np.einsum("nt,nth->h", off, states), "out_in": np.einsum("nt,ntw->w", off, x)}
        for k, side in enumerate(kept):
            own = self.weights[f"{side}_own"]
            back = off[:, :, None] * self.weights["out"][k * size : (k + 1) * size]
            dh, dc = np.zeros((len(x), size), np.float32), np.zeros((len(x), size), np.float32)
            gates, by_own = np.zeros((*x.shape[:2], 4 * size), np.float32), np.zeros_like(own)
            for t, h, c, i, f, o, g, after in reversed(kept[side]):
                live, bent = mask[:, t, None], np.tanh(after)
                dh = dh + back[:, t]
                d_after = live * (dc + dh * o * (1 - bent**2))
                d = np.concatenate(
                    [d_after * g * i * (1 - i), d_after * c * f * (1 - f), live * dh * bent * o * (1 - o), d_after * i * (1 - g**2)],
                    axis=1,
                )
                gates[:, t] = d
                by_own += h.T @ d
                dh, dc = d @ own.T + (1 - live) * dh, d_after * f + (1 - live) * dc
            found[f"{side}_own"] = by_own
            found[f"{side}_in"] = np.einsum("ntw,ntg->wg", x, gates, optimize=True)
        return found

    def label(self, pages: list[list[Block]], most: int = 16_384) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text."""
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        while order:
            some = [order.pop()]
            longest = len(pages[some[0]])
            while order and (len(some) + 1) * longest <= most:
                some.append(order.pop())
            if longest:
                scores = self.scores(*padded([vectors(pages[k]) for k in some]))
                for k, row in zip(some, scores, strict=True):
                    out[k] = row[: len(pages[k])] > 0
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, pages))
    x = np.zeros((len(pages), length, WIDTH), np.float32)
    mask = np.zeros((len(pages), length), np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)], mask[k, : len(page)] = page, 1
    return x, mask


def examples(n: int, seed: int) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Blocks of ``n`` made-up pages and whether each is main text."""
    maker, pages, wanted = PageMaker(seed), [], []
    while len(pages) < n:
        page = blocks(maker.page())
        if page:
            wanted.append(np.array([block.text.startswith(MAIN) for block in page], np.float32))
            pages.append([Block(block.path, block.text.replace(MAIN, "") or "-", block.linked) for block in page])
    return pages, wanted


@lru_cache(2)
def train(n_pages: int = 1_200, rounds: int = 12, at_once: int = 40, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
    """A labeller trained with Adam on ``n_pages`` made-up pages."""
    model, random = BlockLabeller(seed=seed), np.random.default_rng(seed)
    pages, wanted = examples(n_pages, seed)
    rows = [vectors(page) for page in pages]
    by_length = np.argsort([len(page) for page in pages], kind="stable")
    batches = [by_length[k : k + at_once] for k in range(0, n_pages, at_once)]
    first = {name: np.zeros_like(value) for name, value in model.weights.items()}
    second = {name: np.zeros_like(value) for name, value in model.weights.items()}
    step = 0
    for turn in range(rounds):
        for k in random.permutation(len(batches)):
            x, mask = padded([rows[i] for i in batches[k]])
            goal = np.zeros_like(mask)
            for row, i in zip(goal, batches[k], strict=True):
                row[: len(wanted[i])] = wanted[i]
            step += 1
            pace = rate * (1 - turn / rounds)
            for name, slope in model.gradients(x, mask, goal).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                ahead = first[name] / (1 - 0.9**step)
                model.weights[name] -= pace * ahead / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(pages: DataFrame, model: BlockLabeller | None = None, html_col: str = "html") -> DataFrame:
    """The columns of ``pages`` other than the html, with ``text`` and ``n_chars``.

    ``text`` joins the page's main blocks by an empty line; columns of these
    names are replaced.
    """
    others = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                some = batch.iloc[start : start + 512]
                read = [blocks(page) for page in some[html_col]]
                texts = [
                    "\n\n".join(block.text for block, is_main in zip(page, main, strict=True) if is_main)
                    for page, main in zip(read, shared.value.label(read), strict=True)
                ]
                yield some[others].assign(text=texts, n_chars=np.array([len(text) for text in texts], dtype=np.int64))

    schema = "".join(f"`{name}` {pages.schema[name].dataType.simpleString()}, " for name in others)
    return pages.select(*(f"`{name}`" for name in (*others, html_col))).mapInPandas(
        run, f"{schema}text string, n_chars long"
    )
