"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into three transducers: the normaliser (spaces
become ``▁``), the pieces (any sequence of pieces, each with its weight) and
byte fallback (a character without a piece becomes its UTF-8 bytes).  They are
composed with an input on the fly, and the path of smallest weight gives the
ids.

A unigram model's weights are its pieces' scores.  A BPE model merges
neighbours instead, which no weights can express; but a sequence of pieces is
its encoding exactly if merging leaves every neighbouring pair as it is.  So
the piece transducer remembers the last piece, and an arc to a piece that
would have merged across the border weighs infinity.  As every text has one
encoding, only one path to each position has a finite weight.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.llm.text import Memo, by_slices, kept

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: What a character without a piece costs beside the worst score.
FALLBACK_PENALTY = 10.0
TEXTS_AT_ONCE = 200
WORDS_KEPT = 500_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def joined_characters(pieces: Iterable[str]) -> set[str]:
    """The largest set of characters that pieces join with one another, directly or through others, and with no character
    outside it but ``▁``."""
    groups: dict[str, set[str]] = {}
    for a, b in {pair for piece in pieces for pair in pairwise(piece) if SPACE not in pair}:
        small, large = sorted((groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len)
        if small is not large:
            large |= small
            groups.update(dict.fromkeys(small, large))
    return max(groups.values(), key=len, default=set())


class PieceTransducer:
    """A compiled model; :meth:`encode` and :meth:`decode` work on one text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            data = file.read()
        self.digest, parts = hashlib.sha256(data).hexdigest(), list(_fields(data))
        trainer, normaliser = (dict(_fields(next((v for k, v in parts if k == n), b""))) for n in (2, 3))
        if normaliser.get(2):
            raise ValueError("models with a character map are not supported, only the identity normaliser")
        self.merges = trainer.get(3, UNIGRAM) == BPE
        self.prefix, self.squeeze = normaliser.get(3, 1), normaliser.get(4, 1)
        self.texts: list[str] = []
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.bytes = [-1] * 256
        self.unknown = 0
        for number, value in enumerate(v for k, v in parts if k == 1):
            piece = dict(_fields(value))
            text, kind = piece[1].decode(), piece.get(3, NORMAL)
            self.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            self.texts.append(text if kind in (NORMAL, USER_DEFINED, UNUSED) else "")
            if kind == NORMAL:
                self.ids[text] = number
            elif kind == BYTE:
                self.bytes[int(text[1:-1], 16)] = number
            elif kind == UNKNOWN:
                self.unknown = number
        self.numbers = {number: value for value, number in enumerate(self.bytes) if number >= 0}
        self.arcs = self.weigh()
        self.data = [bytes([self.numbers[i]]) if i in self.numbers else t.encode() for i, t in enumerate(self.texts)]
        # Where no piece goes on after a space that follows other text, words can be encoded one by one, and so can
        # their letters and the marks around them if no piece holds both.
        whole = any(SPACE in t.lstrip(SPACE) for t in self.ids)
        letters = re.escape("".join(sorted(joined_characters(self.ids))))
        lettered = f"{SPACE}*[{letters}]+|" if letters else ""
        self.words = re.compile("(?s).+" if whole else f"{lettered}{SPACE}*[^{letters}{SPACE}]+|{SPACE}+")
        self.splits: dict[str, tuple[str, str] | None] = {}

    def weigh(self) -> dict[str, float]:
        """The weight of every piece, and infinity for what only begins one.

        A character without a piece has the weight of byte fallback.
        """
        fallback = 0.0 if self.merges else FALLBACK_PENALTY - min(self.scores)
        arcs = {t[:n]: np.inf if n > 1 else fallback for t in self.ids for n in range(1, len(t) + 1)}
        return {"": fallback} | arcs | {t: 0.0 if self.merges else -self.scores[number] for t, number in self.ids.items()}

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge made the piece last; ``None`` for one character."""
        if piece not in self.splits:
            parts = list(piece)
            while len(parts) > 2:
                found = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
                if not found:
                    break
                i = min(found)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.splits[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.splits[piece]

    def _stays(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of two pieces gives these two pieces again.

        Goes back in time: undo the later of the two last merges, and see if the
        parts then at the border would have merged before it.  Of equal scores the left merge
        comes first.
        """
        left, right = pair
        limit, inclusive = -np.inf, True  # the border must not merge with a score above this
        while True:
            number = self.ids.get(left + right)
            if number is not None:
                score = self.scores[number]
                if score > limit or (inclusive and score == limit):
                    return False
            a, b = self._split(left), self._split(right)
            if a is None and b is None:
                return True
            made_left = self.scores[self.ids[left]] if a else np.inf
            made_right = self.scores[self.ids[right]] if b else np.inf
            # the lower score was merged later; of equal ones the right one was
            if made_right <= made_left:
                right, limit, inclusive = b[0], made_right, True
            else:
                left, limit, inclusive = a[1], made_left, False

    def shortest_path(self, text: str, stays: Memo) -> list[int]:
        """Ids on the path of least weight through the composed transducers."""
        arcs, merges, size = self.arcs, self.merges, len(text)
        weights = [0.0] + [np.inf] * size
        starts, lasts = [0] * (size + 1), [""] * (size + 1)
        for start in range(size):
            cost, last = weights[start], lasts[start]
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                weight = arcs.get(piece)
                if weight is None:  # no piece begins like this
                    if end > start + 1:
                        break
                    weight = arcs[""]
                if cost + weight < weights[end] and not (merges and last and not stays[last, piece]):
                    weights[end], starts[end], lasts[end] = cost + weight, start, piece
        at, path = size, []
        while at:
            piece, at = lasts[at], starts[at]
            number = self.ids.get(piece)
            if number is not None:
                path.append(number)
            elif self.numbers:
                path += [self.bytes[b] for b in reversed(piece.encode())]
            else:
                path.append(self.unknown)
        return path[::-1]

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from text to ids that remembers words and pairs it has met, up to a bound."""
        stays = Memo(self._stays)
        known = Memo(lambda word: np.array(self.shortest_path(word, stays), np.int32).tobytes(), WORDS_KEPT)
        return lambda text: np.frombuffer(b"".join(map(known.__getitem__, self.words.findall(self.normalise(text)))), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; control ids have none, and bytes that aren't UTF-8 become U+FFFD."""
        text = b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")
        text = text.replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encoder_of(model: PieceTransducer) -> Callable[[str], np.ndarray]:
    """The model's encoder; a Python worker keeps the last one, with the words it has met, for its next tasks."""
    return kept(model.digest, model.encoder)


def encode_with(model: PieceTransducer) -> Callable[[str], Column]:
    """A column function from text to ``array<int>`` of piece ids; null stays null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for texts in batches:
            yield by_slices(
                texts, lambda part: pa.array([None if t is None else encoder(t) for t in part], pa.list_(pa.int32())), TEXTS_AT_ONCE
            )

    return encode


def decode_with(model: PieceTransducer) -> Callable[[str], Column]:
    """A column function from piece ids to text; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            # As one array a text's ids become Python numbers at once; to_pylist() would make an Arrow value of each.
            slices = (lists.slice(i, TEXTS_AT_ONCE) for i in range(0, max(1, len(lists)), TEXTS_AT_ONCE))
            yield pa.concat_arrays([
                pa.array([model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in part], pa.string()) for part in slices
            ])

    return decode
