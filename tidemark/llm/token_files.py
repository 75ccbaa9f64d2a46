"""Documents as token ids in flat binary files that training reads by memory map.

A token folder holds for each part ``k`` of the corpus, in ascending doc_id order,

* ``part-k-*.ids``: the token ids one after another, as little-endian unsigned integers of
  two bytes, or of four where the vocabulary needs them;
* ``part-k-*.offsets``: as 64-bit integers, each document's first token within the part,
  and the part's end;
* ``part-k-*.docs``: as 64-bit integers, the documents' ids;

and the table ``parts`` with one row for each part: the name of its files, its documents
and tokens, the ``width`` of an id in bytes, and ``base``, the tokens in all parts before it.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from tidemark.llm.shared import map_rows, new_folder, text_bytes

# Words whose ids a task's process keeps; words beyond that are encoded each time.
KEPT_WORDS = 400_000
LONG = np.dtype("<i8")
NO_ID = np.iinfo(LONG).min
PART = "part int, name string, documents long, tokens long, width int"


class Encoder(dict):
    """Token ids of texts as the bytes that token files hold.

    Where a tokenizer drops white space and never joins what it separates, the ids of a
    text are those of its words in a row, and each word is encoded once. Where it also
    lower-cases and cuts words into runs of letters, single digits and runs of other
    characters, new words are put together from such pieces, which go to the tokenizer's
    model without another normalization. Probes tell whether a tokenizer is of that kind;
    others encode whole texts.
    """

    PROBE = "Ab  cd,\tEF12! (g)\n\u00c9t\u00e9... x--y 3.5;Z "

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pieces: dict[str, bytes] = {}
        # Words of these characters hold no special token, no contraction and nothing
        # that Unicode normalization joins or reorders.
        letters = r"\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF"
        self.plain = regex.compile(rf"[\x21-\x26\x28-\x3B\x3D-\x7B\x7D\x7E{letters}]+")
        self.cuts = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")
        plain = filter(self.plain.fullmatch, map(chr, range(256)))
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda c: [(c, None)]
        self.forms = str.maketrans({c: "".join(part for part, _ in cut(c)) for c in plain})
        whole, words = self.encode(self.PROBE), self.PROBE.split()
        self.by_word = whole == b"".join(map(self.encode, words))
        self.by_piece = self.by_word and whole == b"".join(map(self.put_together, words))

    def as_bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        return self.as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def put_together(self, word: str) -> bytes:
        return b"".join(map(self.piece, self.cuts.findall(word.lower())))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.by_piece and self.plain.fullmatch(text):
            ids = self.put_together(text)
        else:
            ids = self.encode(text)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        ids = self.pieces.get(text)
        if ids is None:
            ids = self.as_bytes([token.id for token in self.tokenizer.model.tokenize(text.translate(self.forms))])
            if len(self.pieces) < KEPT_WORDS:
                self.pieces[text] = ids
        return ids

    def __call__(self, text: bytes) -> bytes:
        if not self.by_word:
            return self.encode(text.decode("utf-8", "replace"))
        return b"".join(map(self.__getitem__, text.split()))


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 1) -> str:
    """Encode every text of ``docs`` and write a token folder; returns its path.

    ``end_id`` follows each document. Rows are range-partitioned by doc_id and each
    task writes its range as one part. A task that runs again writes files of other
    names; the table ``parts`` names those of the tasks that Spark counted, and only
    these are read. Null and empty texts are documents of the end id alone; rows with a
    null doc_id come first; repeated rows are written as often as they occur. An empty
    table gives a folder without documents.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    schema = to_arrow_schema(_parse_datatype_string(PART))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, base) = encoder(tokenizer_file), _file_system(folder)
        end, width = encode.as_bytes([end_id]), encode.kind.itemsize
        doc_ids, offsets, part, file = [], [0], None, None
        for batch in batches:
            for part_id, doc_id, text in zip(*batch.columns, strict=True):
                if file is None:
                    part = part_id.as_py()
                    name = f"part-{part:06d}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(posixpath.join(base, f"{name}.ids"))
                made = encode(text.as_py()) + end
                file.write(made)
                offsets.append(offsets[-1] + len(made) // width)
                doc_ids.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
        if file is None:
            return
        file.close()
        with store.open_output_stream(posixpath.join(base, f"{name}.offsets")) as file:
            file.write(np.array(offsets, dtype=LONG).tobytes())
        with store.open_output_stream(posixpath.join(base, f"{name}.docs")) as file:
            file.write(np.array(doc_ids, dtype=LONG).tobytes())
        row = {"part": part, "name": name, "documents": len(doc_ids), "tokens": offsets[-1], "width": width}
        yield pa.RecordBatch.from_pylist([row], schema=schema)

    store, base = _file_system(folder)
    store.create_dir(base, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    ranges = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    numbered = ranges.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    numbered.mapInArrow(write, PART).write.parquet(f"{folder}/written")
    # One row for each part, and as many parts as there were tasks.
    written = spark.read.schema(PART).parquet(f"{folder}/written").orderBy("part").collect()
    bases = accumulate((row.tokens for row in written), initial=0)
    placed = [(*row, base) for row, base in zip(written, bases, strict=False)]
    spark.createDataFrame(placed, f"{PART}, base long").write.parquet(f"{folder}/parts")
    return folder


def read_token_files(spark: SparkSession, folder: str, of_document: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """One row for each document of a token folder.

    ``start`` is the number of ids of all documents before it, ``n_tokens`` that of its
    own. ``of_document`` gets the document's ids and returns the columns that ``schema``
    names. Files are memory-mapped where they lie on a mounted disk, else read by range.
    """

    def of_part(name: str, width: int, base: int) -> Iterator[tuple]:
        store, root = _file_system(folder)
        path = posixpath.join(root, name)
        with store.open_input_file(f"{path}.offsets") as file:
            offsets = np.frombuffer(file.read(), dtype=LONG).tolist()
        with store.open_input_file(f"{path}.docs") as file:
            doc_ids = np.frombuffer(file.read(), dtype=LONG).tolist()
        local = isinstance(store, fs.LocalFileSystem)
        with pa.memory_map(f"{path}.ids") if local else store.open_input_file(f"{path}.ids") as file:
            for doc_id, first, last in zip(doc_ids, offsets, offsets[1:], strict=False):
                file.seek(first * width)
                ids = np.frombuffer(file.read_buffer((last - first) * width), dtype=f"<u{width}")
                yield None if doc_id == NO_ID else doc_id, base + first, last - first, *of_document(ids)

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.repartition(max(1, parts.count()), "part").select("name", "width", "base")
    return map_rows(spread, of_part, f"doc_id long, start long, n_tokens long, {schema}")


def crc32_of_ids(ids: np.ndarray) -> tuple[int]:
    """Checksum of a document's ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if folder.startswith("file:") or "://" in folder else f"file://{folder}")
