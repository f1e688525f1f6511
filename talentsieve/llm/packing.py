"""Packing of tokenised documents into training sequences of nearly equal length."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentsieve.llm.tables import read_table

#: Tokens of a sequence, and the token that ends a document.
SEQUENCE_TOKENS, END_TOKEN = 1024, 0
#: What is left of a document after whole sequences is cut into pieces of a quarter of a sequence or less.
PIECES_A_SEQUENCE = 4
#: Pieces that are divided among sequences at once.
PIECES_AT_ONCE = 2048
#: How byte-level BPE vocabularies cut a text before they merge bytes, and their one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space that is too long for the pattern, which goes back over it and runs out of room near a million characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}+")


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file; it gives the ids of the same vocabulary's ``tokenizers`` file."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. Long white space is cut off where the pattern would cut it: before its last character if text follows."""
    parts, start = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text) and not text.startswith(SPECIAL, space.end()))
        parts.append(encoding.encode_to_numpy(text[start:space.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[space.start():end]), dtype=np.uint32))
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")])


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Divide pieces among ``windows`` windows of nearly equal total length; returns each piece's window.

    Karmarkar-Karp multiway differencing: every piece starts as a partial
    partition of its own. The two partitions with the largest spread between
    their fullest and emptiest window are merged, full windows of one with
    empty windows of the other, until one partition is left.
    """
    if windows == 1:
        return np.zeros(len(lengths), dtype=np.int64)
    into = np.arange(len(lengths))
    heap = [(-int(n), k, np.array([n]), np.array([k])) for k, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, full, heads = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        shared = max(0, len(full) + len(other) - windows)
        other, others = other[::-1], others[::-1]
        at = len(full) - shared
        into[others[:shared]] = heads[at:]
        sums = np.concatenate([full[:at], full[at:] + other[:shared], other[shared:]])
        heads = np.concatenate([heads, others[shared:]])
        order = np.argsort(-sums, kind="stable")
        sums, heads = sums[order], heads[order]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), first, sums, heads))
    while (into != (up := into[into])).any():
        into = up
    return np.unique(into, return_inverse=True)[1]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each piece's window, with as few windows as differencing fits under ``capacity``: their number rises while one is too full."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        found = differencing(lengths, windows)
        if np.bincount(found, lengths).max() <= capacity:
            return found
        windows += 1 + windows // 200


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` tokens.

    A document is its text's ids and an end token; null and empty texts are the
    end token alone. Whole sequences are cut off a long document first. What is
    left of all documents of a partition is cut into small pieces, and these
    are divided into nearly full sequences by differencing, some thousands at a
    time. So packing needs no shuffle, and memory doesn't grow with the table.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Repeated rows are packed as
    often as they occur; other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        whole: list[tuple] = []
        rests: list[tuple] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

        def close(rests: list[tuple], sequence: int) -> list[tuple]:
            windows = fill_windows(np.array([rest[2] for rest in rests]), capacity)
            used = np.zeros(windows.max() + 1, dtype=np.int64)
            rows = []
            for rest, window in zip(rests, windows):
                rows.append((*rest, sequence + int(window), int(used[window])))
                used[window] += rest[2]
            return rows

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id = doc_id.as_py()
                ids = np.append(encode(encoding, text.as_py() or ""), END_TOKEN).astype("<u4")
                full = len(ids) - len(ids) % capacity
                for start in range(0, full, capacity):
                    whole.append((doc_id, start, capacity, ids[start:start + capacity].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                step = capacity // PIECES_A_SEQUENCE
                for start in range(full, len(ids), step):
                    piece = ids[start:start + step]
                    rests.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
                if len(whole) >= PIECES_AT_ONCE:
                    yield table(whole)
                    whole = []
                if len(rests) >= PIECES_AT_ONCE:
                    rows = close(rests, sequence)
                    sequence, rests = max(row[5] for row in rows) + 1, []
                    yield table(rows)
        if whole:
            yield table(whole)
        if rests:
            yield table(close(rests, sequence))

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(pack, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its ids in place of the ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
