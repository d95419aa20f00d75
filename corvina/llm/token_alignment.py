"""How the tokens of two tokenizers line up, and which pairs of tokens go together.

A byte-level BPE tokenizer and a piece tokenizer cut the same bytes of a text.
Where a token of either ends at the same byte, the two are linked; these places
cut the text into groups of tokens that cover the same bytes. Counts of linked
pairs over all documents tell which token of the one vocabulary stands for which
of the other.

Pairs are counted outside memory. Tasks gather the pairs of some thousand
documents and write them as one run per radix partition of the second
vocabulary: sorted by second token, first token and document, compressed with
zstd. A heap merges the runs of a partition a few dozen at a time, until one list
of counts is left. As that list is sorted by second token, each token's highest
count falls out of one pass over it. The runs are then read once more against
the counts, and every document gets back what its pairs add up to. A pair that
occurs in all documents is one entry per run, so no task holds more than a few
dozen runs of one partition."""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.staging import staged
from corvina.sources.tables import read_table

#: Links gathered by a task before it writes its runs.
RUN_LINKS = 1 << 22
#: Words remembered per Python worker.
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 256
#: Radix partitions: the low digits of the second tokenizer's ids.
PARTITIONS = 32
#: Runs merged by one task.
FAN_IN = 64
#: Longer stretches of white space go to the slower encoder, which takes any length.
LONG_BLANKS = 10_000

#: How the byte-level tokenizer cuts a text before it merges bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")


class ByteTokens:
    """Ids of a byte-level BPE tokenizer and the bytes of every id."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.encode_special_tokens = True
        # bytes that print stand for themselves, the others for the letters that follow
        letters = sorted(ByteLevel.alphabet())
        own = [ord(c) for c in letters if ord(c) < 256]
        others = sorted(set(range(256)) - set(own))
        byte_of = dict(zip(letters, own + others))
        vocabulary = self.plain.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max(self.plain.get_vocab().values()) + 1)
        for token, i in vocabulary.items():
            if all(c in byte_of for c in token):
                self.bytes[i] = bytes(byte_of[c] for c in token)
        merges = json.loads(tokenizer_json)["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        # merging by the smallest id is only right if merges are numbered in order
        self.fast = merged == sorted(merged) and tiktoken.Encoding(
            "bytes", pat_str=WORD_PATTERN, special_tokens={},
            mergeable_ranks={b: i for i, b in enumerate(self.bytes) if b and i <= merged[-1]})

    def encode(self, text: str) -> list[int]:
        if self.fast and not (len(text) > LONG_BLANKS and _longest_blank(text) > LONG_BLANKS):
            return self.fast.encode_ordinary(text)
        return self.plain.encode(text, add_special_tokens=False).ids


def _longest_blank(text: str) -> int:
    """Upper bound of the longest stretch of white space."""
    longest = at = 0
    for word in text.split():
        found = text.index(word, at)
        longest, at = max(longest, found - at), found + len(word)
    return max(longest, len(text) - at)


class PieceTokens:
    """Ids of a piece tokenizer with byte fallback and the bytes of every id."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                      else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(self.pieces.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


class Alignment(NamedTuple):
    """Numbers of tokens, the linked pairs as 64-bit integers, and the groups as text:
    ids of the first tokenizer, ``|``, those of the second."""

    n_a: int
    n_b: int
    links: bytes
    groups: str


class Aligner:
    """Aligns the two tokenizers on some texts after others.

    Neither has tokens that go on after a blank, so a text is the sum of its words,
    which are remembered: None for a word that isn't kept byte by byte."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = ByteTokens(byte_tokenizer), PieceTokens(piece_model)
        self.words: dict[str, Alignment | None] = {}
        #: A linked pair is its second id times this, plus its first id.
        self.first_size = len(self.a.bytes)

    def aligned(self, text: str, b: list[int]) -> Alignment | None:
        """Alignment of a text whose ids in the second tokenizer are ``b``."""
        a = self.a.encode(f" {text}")
        parts_a, parts_b = [self.a.bytes[i] for i in a], [self.b.bytes[i] for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            return None
        names_a, names_b = [str(i) for i in a], [str(i) for i in b]
        ends_b = {end: j for j, end in enumerate(accumulate(map(len, parts_b)), 1)}
        links, groups = [], []
        begin_a = begin_b = 0
        for i, end in enumerate(accumulate(map(len, parts_a)), 1):
            if end in ends_b:
                j = ends_b[end]
                links.append(b[j - 1] * self.first_size + a[i - 1])
                groups.append(",".join(names_a[begin_a:i]) + "|" + ",".join(names_b[begin_b:j]))
                begin_a, begin_b = i, j
        return Alignment(len(a), len(b), array("q", links).tobytes(), ";".join(groups))

    def texts(self, texts: list[str | None]) -> Iterator[Alignment]:
        """Texts that are null, empty or not kept byte by byte have no tokens."""
        split = [text.split(" ") if text else [] for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({word for words in split for word in words} - self.words.keys())
        for word, b in zip(new, self.b.encode(new)):
            self.words[word] = self.aligned(word, b)
        for text, words in zip(texts, split):
            # several blanks in a row may be one token
            found = [None] if "" in words else list(map(self.words.__getitem__, words))
            if not text:
                yield NOTHING
            elif None in found:
                yield self.aligned(text, self.b.encode([text])[0]) or NOTHING
            else:
                n_a, n_b, links, groups = zip(*found)
                yield Alignment(sum(n_a), sum(n_b), b"".join(links), ";".join(groups))


NOTHING = Alignment(0, 0, b"", "")


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
                                       for a in arrays), 1)


def _unpacked(data: bytes, arrays: int) -> list[np.ndarray]:
    """Arrays of ``_packed``, which keeps bytes of equal weight together."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(arrays, 8, -1)
    return [np.ascontiguousarray(p.T).view(np.int64).reshape(-1) for p in planes]


def sorted_runs(links: np.ndarray, items: np.ndarray, first_size: int,
                partitions: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A run for every partition that has links: its pairs with their counts and number
    of documents, and the documents of each pair with how often they have it.

    ``links``: second id * ``first_size`` + first id. ``items``: the document's place."""
    if not len(links):
        return
    size = int(items.max()) + 1
    keys, n = np.unique(links * size + items, return_counts=True)
    pair, item = np.divmod(keys, size)
    part = pair // first_size % partitions
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=partitions))
    for number, own in enumerate(np.split(order, ends[:-1])):
        if len(own):
            pairs, first = np.unique(pair[own], return_index=True)
            yield (number, _packed(np.diff(pairs, prepend=0), np.add.reduceat(n[own], first),
                                   np.diff(first, append=len(own))), _packed(item[own], n[own]))


RUN_SCHEMA = ("run long, item int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, groups string, part int, pairs binary, places binary")


def _aligned(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, partitions: int,
             run_links: int, keep_groups: bool) -> DataFrame:
    """One row per document, and the runs of its pairs; ``part`` is null for documents."""
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    schema = docs.sparkSession.createDataFrame([], RUN_SCHEMA).schema
    names = schema.names

    def rows(found: list[dict]) -> pa.RecordBatch:
        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        kinds = dict(field.split(" ") for field in RUN_SCHEMA.split(", "))
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(name) for r in found], types[kinds[name]]) for name in names], names)

    def read(batches):
        aligner = Aligner(*files.value)
        run, item, held, links = TaskContext.get().partitionId() << 32, 0, 0, []

        def runs():
            items = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
            for part, pairs, places in sorted_runs(np.frombuffer(b"".join(links), np.int64), items,
                                                   aligner.first_size, partitions):
                yield rows([{"run": run, "part": part, "pairs": pairs, "places": places}])

        for batch in batches:
            found = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, own in zip(part.column(0).to_pylist(), aligner.texts(part.column(1).to_pylist())):
                    n = len(own.links) // 8
                    found.append({
                        "run": run, "item": item, "doc_id": doc_id, "n_a": own.n_a, "n_b": own.n_b,
                        "n_groups": n, "n_links": n, "groups": own.groups if keep_groups else None,
                        "groups_sha256": sha256(own.groups.encode()).hexdigest() if own.groups else ""})
                    links.append(own.links)
                    item, held = item + 1, held + n
                    if held >= run_links:
                        yield from runs()
                        run, item, held, links = run + 1, 0, 0, []
            yield rows(found)
        yield from runs()

    return staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, RUN_SCHEMA))


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs and their counts, from runs that each have both."""
    # pair and count in one integer compare faster than tuples
    streams = [map(int.__add__, map((1 << 64).__mul__, pairs.tolist()), counts.tolist())
               for pairs, counts in runs]
    pairs, counts, last = [], [], None
    for entry in heapq.merge(*streams):
        pair, n = entry >> 64, entry & (1 << 64) - 1
        if pair == last:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
            last = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _counts(runs: DataFrame, number: int, fan_in: int) -> DataFrame:
    """``part`` and its pairs with their counts over all runs."""
    def merge(table: pa.Table) -> pa.Table:
        streams = []
        for data in table.column("pairs"):
            steps, counts, _ = _unpacked(data.as_py(), 3)
            streams.append((np.cumsum(steps), counts))
        pairs, counts = merged(streams)
        return pa.table({"part": table.column("part")[:1], "run": table.column("salt")[:1],
                         "pairs": [_packed(np.diff(pairs, prepend=0), counts, counts)]},
                        pa.schema([("part", pa.int32()), ("run", pa.int64()), ("pairs", pa.binary())]))

    while True:
        number = -(-number // fan_in)
        runs = (runs.select("part", "pairs", F.pmod(F.xxhash64("run"), F.lit(number)).alias("salt"))
                .groupBy("part", "salt").applyInArrow(merge, "part int, run long, pairs binary"))
        if number <= 1:
            return runs.select("part", "pairs")
        runs = staged(runs)


def align_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str,
                 keep_groups: bool = True, partitions: int = PARTITIONS, run_links: int = RUN_LINKS,
                 fan_in: int = FAN_IN) -> DataFrame:
    """Alignment of both tokenizers on every document, and what its links are worth.

    Takes ``doc_id`` and ``text``; other columns are ignored. The byte-level tokenizer
    gets the text after a blank, which the piece tokenizer adds itself. Strings of
    special tokens are plain text. One row per row of ``docs``:

    - ``n_a``, ``n_b``: tokens of the first and second tokenizer,
    - ``groups``: ids of either by group, as ``1,2|3;4|5,6``, and ``groups_sha256``;
      without ``keep_groups`` only the latter,
    - ``n_groups``, ``n_links``: groups, and pairs of tokens that end at the same byte,
    - ``n_best``: links whose pair is the most frequent one of its second token in all
      documents, ties included,
    - ``count_sum``: counts of the links' pairs in all documents, summed over links.

    Texts that are null, empty or that a tokenizer doesn't keep byte by byte have no
    tokens: zeros and empty strings. Repeated rows count as often as they occur."""
    table = _aligned(docs, byte_tokenizer_file, piece_model_file, partitions, run_links, keep_groups)
    runs = table.where("part is not null").select("run", "part", "pairs", "places")
    number = runs.select("run").distinct().count()
    salts = max(1, -(-number // fan_in))
    from_second = _second_of(byte_tokenizer_file)

    def give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
        """What the pairs of each run are worth to its documents."""
        out: dict[str, list] = {"run": [], "worth": []}
        if len(counts):
            steps, total, _ = _unpacked(counts.column("pairs")[0].as_py(), 3)
            pairs = np.cumsum(steps)
            second = pairs // from_second
            first = np.flatnonzero(np.diff(second, prepend=-1))
            best = total == np.repeat(np.maximum.reduceat(total, first), np.diff(first, append=len(pairs)))
        for row in runs.select(["run", "pairs", "places"]).to_pylist():
            steps, _, documents = _unpacked(row["pairs"], 3)
            item, n = _unpacked(row["places"], 2)
            at = np.repeat(np.searchsorted(pairs, np.cumsum(steps)), documents)
            items = int(item.max()) + 1
            out["run"].append(row["run"])
            out["worth"].append(_packed(*(_sums(item, n * value[at], items) for value in (best, total))))
        return pa.table(out, pa.schema([("run", pa.int64()), ("worth", pa.binary())]))

    counts = (_counts(runs.select("run", "part", "pairs"), number, fan_in)
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    worth = (runs.withColumn("salt", F.pmod(F.xxhash64("run"), F.lit(salts)).cast("int"))
             .groupBy("part", "salt").cogroup(counts.groupBy("part", "salt"))
             .applyInArrow(give_back, "run long, worth binary"))

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]

    def add(documents: pa.Table, worth: pa.Table) -> pa.Table:
        best, total = np.zeros((2, int(max(documents.column("item").to_pylist(), default=0)) + 1), np.int64)
        for data in worth.column("worth"):
            for sums, part in zip((best, total), _unpacked(data.as_py(), 2)):
                sums[:len(part)] += part
        item = documents.column("item").to_numpy()
        return (documents.append_column("n_best", pa.array(best[item]))
                .append_column("count_sum", pa.array(total[item])).select(names))

    documents = table.where("part is null").select(
        "run", "item", *[name for name in names if name not in ("n_best", "count_sum")])
    found = (documents.groupBy("run").cogroup(worth.groupBy("run"))
             .applyInArrow(add, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                "n_best long, count_sum long, groups_sha256 string, groups string"))
    return found if keep_groups else found.drop("groups")


def _sums(item: np.ndarray, values: np.ndarray, items: int) -> np.ndarray:
    """Sums of whole numbers by item, exact beyond what floating point holds."""
    out = np.zeros(items, np.int64)
    np.add.at(out, item, values)
    return out


def _second_of(byte_tokenizer_file: str) -> int:
    """What a pair is divided by to get its second id: the first vocabulary's size."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(byte_tokenizer_file).get_vocab().values()) + 1


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How well the byte-level and the piece tokenizer agree on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"), keep_groups=False)
