"""Token counts of texts by greedy word pieces, without building the pieces.

The vocabulary is a trie. Each of its nodes knows where to go on when the next character
has no child there: the greedy pieces of the text read so far are popped, all at once, and
the failure link leads to the node of what is left of it. Their number is worked out when
the trie is built, so counting takes time in proportion to a word's length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import map_rows, text_bytes

NOWHERE = -1
# Words whose counts a task's process keeps; others are counted each time.
KEPT_WORDS = 1_000_000


class PieceCounter(dict):
    """Number of greedy longest-match pieces of a word, given as UTF-8 bytes.

    ``start`` is put before each word; pieces that begin with ``inner`` only match
    inside of words, without it. With ``by_bytes``, a character at which no piece fits
    counts as its UTF-8 bytes, and the word goes on after it; otherwise a word that the
    vocabulary can't spell is one unknown piece.
    """

    def __init__(self, pieces: Iterable[str], start: str = "", inner: str = "", by_bytes: bool = False):
        self.start, self.again, self.by_bytes = start, int(bool(inner)), by_bytes
        self.children: list[dict[str, int]] = [{} for _ in range(1 + self.again)]
        whole = set()
        for piece in pieces:
            inside = bool(inner) and piece.startswith(inner)
            node = self.again if inside else 0
            for char in piece.removeprefix(inner) if inside else piece:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            whole.add(node)
        self._link(whole)

    def _link(self, whole: set[int]) -> None:
        self.failure, self.popped = [NOWHERE] * len(self.children), [0] * len(self.children)
        queue = deque({0, self.again})
        while queue:  # by depth, as a failure link leads to a node of less depth
            node = queue.popleft()
            for char, child in self.children[node].items():
                if child in whole:
                    self.failure[child], self.popped[child] = self.again, 1
                else:
                    to, popped = self._step(self.failure[node], char, self.popped[node])
                    self.failure[child], self.popped[child] = to, popped
                queue.append(child)

    def _step(self, node: int, char: str, popped: int) -> tuple[int, int]:
        """The node after ``char``, and the pieces popped so far."""
        while node != NOWHERE and char not in self.children[node]:
            popped += self.popped[node]
            node = self.failure[node]
        if node != NOWHERE:
            return self.children[node][char], popped
        return (self.again, popped + len(char.encode())) if self.by_bytes else (NOWHERE, popped)

    def count(self, word: str) -> int:
        node, popped = 0, 0
        for char in self.start + word:
            node, popped = self._step(node, char, popped)
            if node == NOWHERE:
                return 1
        while node not in (self.again, NOWHERE):
            popped += self.popped[node]
            node = self.failure[node]
        return 1 if node == NOWHERE else popped

    def __missing__(self, word: bytes) -> int:
        number = self.count(word.decode("utf-8", "replace"))
        if len(self) < KEPT_WORDS:
            self[word] = number
        return number


@cache
def counter_of_model(path: str) -> PieceCounter:
    """This process's counter for the pieces of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    plain = (i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return PieceCounter(map(model.id_to_piece, plain), start="▁", by_bytes=any(map(model.is_byte, ids)))


def token_counts(docs: DataFrame, counter: Callable[[], PieceCounter]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``docs``.

    ``counter`` is called in the tasks and returns the vocabulary's counter. Words are
    what white space separates. Null and empty texts have no token; null doc_ids and
    repeated rows are returned as they are; an empty table gives no rows.
    """

    def of_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        words = text.split()
        yield doc_id, len(words), sum(map(counter().__getitem__, words))

    return map_rows(docs.select(F.col("doc_id").cast("long"), text_bytes()), of_row, "doc_id long, n_words long, n_tokens long")
