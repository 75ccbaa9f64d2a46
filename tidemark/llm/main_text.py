"""The main text of web pages, by a linear-chain conditional random field over their blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.page_blocks import Block, page_blocks
from tidemark.llm.page_samples import labelled_pages
from tidemark.llm.shared import map_rows


def text_features(block: Block) -> list[str]:
    """What the text itself tells: its length, links, and how it ends."""
    text = block.text
    linked = "none" if block.link_share == 0 else "some" if block.link_share < 0.5 else "most"
    found = ["always", f"length {min(len(text).bit_length(), 10)}", f"links {linked}"]
    if not block.around:
        found.append("nothing around")
    if text[-1] in ".!?:\"'”»":
        found.append("sentence")
    if "©" in text:
        found.append("copyright")
    return found


class BlockTagger:
    """Labels each block of a page as main text or not.

    The score of a row of labels is the sum of the weights of what is around and in the
    blocks labelled as main text, and of a weight for each pair of neighbouring labels.
    """

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights = weights
        self.steps = steps.tolist()  # [label][next label]

    def score(self, block: Block) -> float:
        return sum(self.weights.get(name, 0.0) for name in (*block.around, *text_features(block)))

    def labels(self, blocks: Sequence[Block]) -> list[bool]:
        """The most probable labels of all blocks together (Viterbi)."""
        (stay_out, enter), (leave, stay_in) = self.steps
        out, main = 0.0, 0.0
        came_from: list[tuple[bool, bool]] = []
        for block in blocks:
            from_main = (main + leave > out + stay_out, main + stay_in > out + enter)
            came_from.append(from_main)
            out, main = max(main + leave, out + stay_out), max(main + stay_in, out + enter) + self.score(block)
        label, found = main > out, []
        for from_main in reversed(came_from):
            found.append(label)
            label = from_main[label]
        return found[::-1]


def train(pages: Sequence[str], rounds: int = 100, rate: float = 0.3, prior: float = 0.05) -> BlockTagger:
    """Fit a tagger to labelled pages, in which attributes ``data-main`` say what is main text.

    Gradient ascent (Adam) on the likelihood of the labels, whose expectations come from
    forward and backward sums along all pages at once; ``prior`` keeps weights small.
    Names that a single page has are left out. Training needs no Spark and is done where
    it is called, so the number of pages should stay in the thousands.
    """
    read = [blocks for blocks in map(page_blocks, pages) if blocks]
    features = [[(*block.around, *text_features(block)) for block in blocks] for blocks in read]
    seen = Counter(name for page in features for name in {name for block in page for name in block})
    names = {name: i for i, name in enumerate(sorted(name for name, n in seen.items() if n > 1))}
    length = np.array([len(page) for page in features])
    places = [(p, t, names[name]) for p, page in enumerate(features) for t, block in enumerate(page) for name in block if name in names]
    page, at, name = np.array(places).T
    gold = np.zeros((len(read), length.max()), dtype=int)
    for p, blocks in enumerate(read):
        gold[p, : len(blocks)] = [block.main for block in blocks]
    place = page * gold.shape[1] + at
    inside = np.arange(gold.shape[1]) < length[:, None]
    last = np.arange(len(read)), length - 1

    weights = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    follow = inside[:, 1:]
    gold_steps = np.array([[np.sum(follow & (gold[:, :-1] == a) & (gold[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    for step in range(1, rounds + 1):
        steps = weights[-4:].reshape(2, 2)
        scores = np.zeros((*gold.shape, 2))
        scores[..., 1] = np.bincount(place, weights[name], gold.size).reshape(gold.shape)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, gold.shape[1]):
            forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
        for t in range(gold.shape[1] - 2, -1, -1):
            ahead = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(inside[:, t + 1, None], ahead, 0.0)
        total = np.logaddexp.reduce(forward[last], axis=1)
        likely = np.exp(forward + backward - total[:, None, None])[..., 1] * inside
        pairs = forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected_steps = np.where(follow[..., None, None], np.exp(np.minimum(pairs, 0.0)), 0.0).sum(axis=(0, 1))
        gradient = np.bincount(name, (gold - likely).ravel()[place], len(weights))
        gradient[-4:] = (gold_steps - expected_steps).ravel()
        gradient -= prior * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return BlockTagger({n: float(weights[i]) for n, i in names.items()}, weights[-4:].reshape(2, 2))


@cache
def default_tagger() -> BlockTagger:
    """A tagger trained on made-up pages of common layouts."""
    return train(labelled_pages())


def main_text(html: str, tagger: BlockTagger) -> str:
    """The main text of one page, a line for each block."""
    blocks = page_blocks(html, tagger.weights)
    return "\n".join(block.text for block, main in zip(blocks, tagger.labels(blocks), strict=True) if main)


def main_texts(pages: DataFrame, tagger: BlockTagger | None = None) -> DataFrame:
    """``page_id, url, text``: the main text of every row of ``pages`` (``page_id, url, html``).

    That is the article without menus, headers, footers, sidebars, notices, adverts,
    forms and readers' comments. Each block is a line, its white space single blanks;
    character references are decoded; scripts, styles and markup are no text.

    Blocks are told apart by a field over the whole page: tags and names of the elements
    around a block, its text, and the labels of its neighbours. ``tagger`` is trained on
    labelled pages; without one, on made-up pages of common layouts.

    Null and empty pages, and pages without main text, have an empty text; a text without
    markup is a page of one block. Repeated rows and null ids are returned as they are.
    Other columns don't matter. An empty table gives no rows.
    """
    tagger = tagger or default_tagger()

    def of_page(page_id: int | None, url: str | None, html: str | None) -> Iterator[tuple]:
        yield page_id, url, main_text(html or "", tagger)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_rows(rows, of_page, "page_id long, url string, text string")
