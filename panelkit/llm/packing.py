"""Packing tokenised documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import cuts_by_bytes, kept

SEPARATOR = 0
_LETTER, _MARK, _WHITE, _BLANK = 1, 2, 3, 4
_CHARACTERS = {
    _LETTER: r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f",  # Latin
    _MARK: r"!-/:-@\[-`{-~",  # ASCII
    _WHITE: r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000",
    _BLANK: " ",
}
#: The kind of each character up to U+3001; 0 is any other, as are all characters after it.
_KINDS = np.array([next((k for k, c in _CHARACTERS.items() if re.match(f"[{c}]", chr(i))), 0) for i in range(0x3002)], np.uint8)
CHUNKS_KEPT = 500_000
LEARNED_AT_ONCE = 500
BYTES_AT_ONCE = 1_000_000


def cut_chunks(texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts, end to end, and the number of each text's first chunk (and of all chunks).

    Byte-level BPE never merges across a chunk's borders.  They lie between a Latin letter and an ASCII mark, and around
    white space, whose last character is a chunk of its own or, if it is a space, begins the next one.
    """
    text = "".join(texts)
    firsts = np.cumsum([0, *map(len, texts)])
    kinds = _KINDS[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), len(_KINDS) - 1)]
    white = kinds >= _WHITE
    begins = np.zeros(len(text) + 1, bool)
    if text:
        ends = white[:-1] & ~white[1:]
        begins[1:-1] = (white[1:] & ~white[:-1]) | (ends & (kinds[:-1] == _WHITE)) | ((kinds[:-1] == _LETTER) & (kinds[1:] == _MARK))
        ends[firsts[(firsts > 0) & (firsts < len(text))] - 1] = False  # white space that closes a text stays whole
        begins[:-2] |= ends
    begins[firsts] = True
    borders = np.flatnonzero(begins)
    numbers = np.searchsorted(borders, firsts)
    data = text.encode()
    if len(data) > len(text):
        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        borders = np.append(characters, len(data))[borders]
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(borders) - 1, buffers).dictionary_encode(), numbers


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Every distinct chunk of text is tokenised once and remembered, up to a bound.
    New chunks are tokenised some hundred at a time, as one text.  Those that
    begin with a space are told apart by it; between others stands a line
    break, a token of its own.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        (self.line_break,) = self._ids("\n")
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True  # how byte-level BPE writes a space

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: Sequence[str]) -> None:
        spaces = {c for c in new if c.isspace()}
        after_space = [c for c in new if c[0] == " " and c not in spaces]
        others = [c for c in new if c[0] != " " and c not in spaces]
        ids = self._ids("".join(after_space))
        joined, cuts = ids.tobytes(), [*(np.flatnonzero(self.spaced[ids]) * 4).tolist(), 4 * len(ids)]
        self.known.update((c, joined[a:b]) for c, (a, b) in zip(after_space, pairwise(cuts), strict=True))
        ids = self._ids("\n".join(["", *others, ""]))
        joined, cuts = ids.tobytes(), (np.flatnonzero(ids == self.line_break) * 4).tolist()
        self.known.update((c, joined[a + 4 : b]) for c, (a, b) in zip(others, pairwise(cuts), strict=True))
        self.known.update((c, self._ids(c).tobytes()) for c in spaces)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        # A token such as <|endoftext|> also changes how the white space before it is cut, so its texts are tokenised whole.
        whole = {i for i, t in enumerate(texts) if t and any(x in t for x in self.special)}
        chunks, numbers = cut_chunks(["" if t is None or i in whole else t for i, t in enumerate(texts)])
        if len(self.known) > CHUNKS_KEPT:  # forget the older half
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(gaps), LEARNED_AT_ONCE):
            part = gaps[first : first + LEARNED_AT_ONCE]
            self._learn([distinct[i] for i in part])
            for i in part:
                found[i] = self.known[distinct[i]]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)
        which = chunks.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        shifts = (np.cumsum(sizes) - sizes)[which] - ends[:-1]  # from a chunk's place in the texts to its place in ids
        joined = ids[np.arange(ends[-1]) + np.repeat(shifts, sizes[which])].tobytes()
        cuts = (4 * ends[numbers]).tolist()
        return [self._ids(texts[i]).tobytes() if i in whole else joined[a:b] for i, (a, b) in enumerate(pairwise(cuts))]


def encoder_of(path: str, changed: int) -> Encoder:
    """The encoder of a file as last changed; a Python worker keeps it, with the chunks it has met, for its next tasks."""
    return kept((path, changed), lambda: Encoder(path))


class FirstFit:
    """Finds the first bin with enough room: a tournament tree whose nodes hold the most room below them."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [room] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin it fits; its bin, and the room there before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found, before = node - self.leaves, room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; sizes lie between 1 and ``capacity``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    full = int((sizes == capacity).sum())
    bins[order[:full]] = np.arange(full)  # full pieces need no search
    tree = FirstFit(len(sizes) - full, capacity)
    for i in order[full:].tolist():
        found, room = tree.put(int(sizes[i]))
        bins[i], offsets[i] = full + found, capacity - room
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    group_size: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    A document is its token ids (none for a null or empty text) and a closing
    separator.  Documents longer than ``capacity`` are cut into full pieces
    and a rest.  Pieces are dealt at random into groups of about
    ``group_size`` documents, and each group is packed by itself, first fit
    decreasing, so no task ever holds more than one group.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that the
    driver can read; Spark ships the file to the executors.  Returns
    ``(id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset)``,
    and ``token_ids`` if ``with_ids``.  Every input row is packed, also rows
    with a repeated or null id.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    groups = max(1, -(-docs.count() // group_size))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        encoder = encoder_of(path, os.stat(path).st_mtime_ns)
        closing = np.array([SEPARATOR], "<u4").tobytes()
        for batch in filter(len, batches):
            for first, end in pairwise(cuts_by_bytes(batch["text"], BYTES_AT_ONCE)):
                part = batch.slice(first, end - first)
                owners, pieces = [], []
                for row, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                    ids += closing
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        owners.append(row)
                        pieces.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(owners)), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                )

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "ids_crc32", "id", "start"], ascending=False, ignore_index=True)
        bins, offsets = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        frame["sequence_id"], frame["offset"] = frame["group"] * 2**32 + bins, offsets
        if with_ids:
            frame["token_ids"] = [np.frombuffer(x, "<i4") for x in frame["ids"]]
        return frame.drop(columns=["group", "ids"])

    pieces = rows.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(groups)))
    columns = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    packed = pieces.groupBy("group").applyInPandas(pack, columns + ", token_ids array<int>" * with_ids)
    return packed.withColumnRenamed("id", id_col)
