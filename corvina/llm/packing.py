"""Packing documents into training sequences by vector best fit.

Each document is tokenized and closed by an end id; only documents longer than
a sequence are cut. Items are then placed, longest first, under three
capacities per sequence: tokens, documents and attention cost (the sum of
squared lengths). Among the open sequences that can take an item under every
capacity, the one left with the smallest weighted residual is chosen.

Items are dealt at random to groups of a few thousand, each packed by one
task. Every group leaves at most a few sequences partly filled, so the number
of sequences stays within a fraction of a percent of one global packing while
no task ever holds more than its group."""

from __future__ import annotations

import os
import re
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_ITEMS = 8192
#: Chunks of text, and words, remembered per Python worker.
CACHED_WORDS = 1_000_000
#: A task hands on its pieces when they have so many tokens.
HELD_TOKENS = 1 << 22

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: A plain Latin word with closing punctuation, other than apostrophes: the
#: tokenizer splits it between the two and takes the word in lower case.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies spell the letters from U+0080 to U+00FF."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    spelt = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(spelt[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


BYTE_CHARACTERS = _byte_characters()


class TokenBytes(dict):
    """Ids of a blank-delimited chunk of text as little-endian unsigned 32-bit
    integers. The tokenizer drops white space and no token spans it, so a
    text's ids are those of its chunks, joined. Chunks are remembered, and so
    are the words in them, which recur with other punctuation and case."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {"": b""}

    def word(self, text: str) -> bytes:
        found = self.words.get(text)
        if found is None:
            if len(self.words) > CACHED_WORDS:
                self.words = {"": b""}
            found = self.words[text] = self.encoded(text)
        return found

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        plain = PLAIN_WORD.fullmatch(chunk)
        found = self[chunk] = (self.word(plain[1].lower()) + self.word(plain[2]) if plain
                               else self.encoded(chunk))
        return found

    def encoded(self, text: str) -> bytes:
        """Lower-case Latin words need none of the tokenizer's clean-up."""
        plain = text.islower() and text.isalpha()
        if plain and text.isascii():
            ids = [token.id for token in self.model.tokenize(text)]
        elif plain and max(text) <= "ÿ":
            ids = [token.id for token in self.model.tokenize(text.translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, keep_ids: bool = False,
                 piece_columns: tuple[str, ...] = ()) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text is an
    empty one: its only id is the end id. One row per piece: its number from 0,
    where it starts in the document, its length, the CRC-32 of its ids and,
    with ``keep_ids``, the ids. ``piece_columns`` are arrays with a value for each
    piece of the document, which the piece gets."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.asarray([end_id], "<u4").tobytes()

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def table(rows: list[tuple], values: list[pa.Array]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, t) for c, t in zip(columns, types)), *values], [*names, *piece_columns])

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = TokenBytes(tokenizer.value)
        for batch in batches:
            values = [column.flatten() for column in batch.columns[2:]]
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                                + ((np.frombuffer(part, "<u4"),) if keep_ids else ()))
                held += len(ids) // 4
                if held > HELD_TOKENS:
                    yield table(rows, [v[:len(rows)] for v in values])
                    values = [v[len(rows):] for v in values]
                    rows, held = [], 0
            yield table(rows, values)

    given = docs.select("doc_id", "text", *piece_columns)
    schema = [PIECE_SCHEMA, *["ids array<long>"] * keep_ids,
              *(f"{name} {given.schema[name].dataType.elementType.simpleString()}"
                for name in piece_columns)]
    return given.mapInArrow(cut, ", ".join(schema))


def best_fit(lengths: np.ndarray, capacity: int, max_documents: int, max_attention: float,
             weights: tuple[float, float, float], rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item of one group.

    ``rule`` names how the open sequences that can take an item are compared:
    ``norm`` by the weighted norm of what stays free after placing it, ``dot``
    by the weighted dot product of the item's demand and what is free before.
    The smallest value is the tightest fit; ties go to the oldest sequence. An
    item that alone exceeds the attention capacity gets a sequence of its own."""
    scale = np.array([capacity, max_documents, max_attention], float)
    factor = np.asarray(weights, float)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((len(lengths), 3))
    numbers = np.empty(len(lengths), np.int64)
    shortest = lengths.min(initial=capacity)
    opened = live = 0
    for i in order:
        demand = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        now = free[:live]
        fits = np.flatnonzero((now >= demand).all(axis=1))
        if len(fits):
            left = now[fits]
            cost = (((left - demand) / scale) ** 2 @ factor if rule == "norm"
                    else (left / scale * (demand / scale)) @ factor)
            at = fits[np.argmin(cost)]
        else:
            at = live
            free[at], numbers[at] = scale, opened
            opened, live = opened + 1, live + 1
        sequence[i], offset[i] = numbers[at], capacity - free[at, 0]
        free[at] -= demand
        if free[at, 0] < shortest or free[at, 1] < 1:
            free[at:live - 1], numbers[at:live - 1] = free[at + 1:live], numbers[at + 1:live]
            live -= 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: float | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm",
         group_items: int = GROUP_ITEMS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity``.

    Takes the columns of ``token_pieces``. Without ``max_documents`` or
    ``max_attention`` those capacities are the largest a sequence of
    ``capacity`` tokens can need, so that they never bind. Pieces of equal
    length are interchangeable: which of them share a sequence isn't defined.
    No pieces give no rows."""
    pieces = staged(pieces)
    groups = max(1, -(-pieces.count() // group_items))
    documents = max_documents or capacity
    attention = float(max_attention or capacity ** 2)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, documents, attention,
                                    weights, rule)
        rows["sequence_id"] = sequence * groups + key[0]
        rows["offset"] = offset
        return rows.drop(columns="pack_group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces
            .withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("pack_group")
            .applyInPandas(place, f"{schema}, sequence_id long, offset long"))


def pack_tokens(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of ``docs`` with their token ids, ``sequence_id`` and ``offset``.

    Takes ``doc_id``, which must be unique and not null, ``text`` and other
    columns, whose values the pieces get. Lengths decide the places, so tokens
    aren't kept or sent until these are known: the places go to the texts, which
    are tokenized again."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    place = F.struct("piece", "sequence_id", "offset")
    places = (pack(token_pieces(docs, tokenizer_file, capacity), capacity)
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(place)).alias("places")))
    placed = docs.join(places.hint("shuffle_hash"), "doc_id").select(
        "doc_id", "text", F.col("places.sequence_id"), F.col("places.offset"),
        *[F.array_repeat(name, F.size("places")).alias(name) for name in others])
    return token_pieces(placed, tokenizer_file, capacity, keep_ids=True,
                        piece_columns=("sequence_id", "offset", *others))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, so that a
    training run wastes as little of each sequence as it can."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, base, "documents"), tokenizer_file))
