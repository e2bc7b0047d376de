"""Toxic passages of documents, and a toxicity score for each whole document.

Labels say only whether a document is toxic.  :func:`toxic_stems` finds the
word beginnings that explain the toxic documents, which turns document labels
into labelled words; a conditional random field learns from those.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.crf import LETTERS, Reader, WordTagger, reader_of
from panelkit.llm.text import by_slices

SCHEMA = "score double, starts array<int>, ends array<int>"
FIELDS = pa.schema([("score", pa.float64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])
STEM_SIZES = (4, 5, 6)


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> list[tuple[str, int]]:
    """``(text, toxic)`` of at most ``per_class`` toxic and as many clean documents, chosen by hashed id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with nulls are left
    out).  Ids are chosen from the labels alone; then their texts are read.
    """
    marked: dict = {}
    for toxic in (0, 1):
        rows = labels.where(F.col("toxic") == toxic).where("doc_id is not null").select("doc_id").distinct()
        marked |= {r.doc_id: toxic for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()}
    texts = docs.where(F.col("doc_id").isin(list(marked)) & F.col("text").isNotNull()) if marked else docs.limit(0)
    return sorted((r.text, marked[r.doc_id]) for r in texts.select("doc_id", "text").collect())


def _beginnings(words: Sequence[str]) -> set[str]:
    """Every word, closed by a space, and its beginnings of a few lengths."""
    return {w + " " for w in words} | {w[:n] for w in words for n in STEM_SIZES if len(w) >= n}


def _distinct(texts: Sequence[list[str]]) -> list[list[str]]:
    """One text of each group of near copies: those that start alike or share an extreme run of four words."""
    seen: set = set()
    out = []
    for words in texts:
        runs = list(zip(words, words[1:], words[2:], words[3:], strict=False)) or [tuple(words)]
        keys = {("start", *words[:8]), ("first", *min(runs)), ("last", *max(runs))}
        if not keys & seen:
            out.append(words)
        seen |= keys
    return out


def toxic_stems(toxic: Sequence[list[str]], clean: Sequence[list[str]], least: int = 3, purity: float = 0.97) -> list[str]:
    """Word beginnings that mark toxic texts.

    At least ``purity`` of the texts that hold a beginning must be toxic, and
    at least ``least`` of those.  A beginning is taken if it is in so many
    toxic texts that chance can't explain it, or if it is the best one for
    ``least`` toxic texts that no other explains (greedy cover).  Near copies
    count once, so they can't make a text's ordinary words look toxic.
    """
    texts = [set(w) for w in _distinct(toxic)]
    in_clean = Counter(b for w in _distinct(clean) for b in _beginnings(w))
    holders: dict[str, set[int]] = defaultdict(set)
    for i, words in enumerate(texts):
        for b in _beginnings(words):
            holders[b].add(i)
    pure = {b: h for b, h in holders.items() if len(h) >= least and len(h) >= purity * (len(h) + in_clean[b])}
    share = len(texts) / max(1, len(texts) + len(clean))
    enough = (math.log(max(1, len(holders))) + 3) / -math.log(min(max(share, 1e-6), 0.9))
    stems = [b for b, h in pure.items() if len(h) >= enough]
    left = set(range(len(texts))).difference(*(holders[b] for b in stems))
    while True:
        pure = {b: rest for b, h in pure.items() if len(rest := h & left) >= least}
        if not pure:
            return stems
        stems.append(max(pure, key=lambda b: (len(pure[b]), -len(b), b)))
        left -= pure[stems[-1]]


def is_toxic(word: str, stems: set[str]) -> bool:
    return word + " " in stems or any(word[:n] in stems for n in STEM_SIZES)


def fit(sample: Sequence[tuple[str, int]], most_words: int = 400_000) -> WordTagger | None:
    """Train a clean/toxic word tagger; ``None`` if the sample explains no toxic text.

    Toxic texts come first in training, and only the neighbourhood of their
    toxic words is used; clean texts fill up to ``most_words`` words.
    """
    words = [(LETTERS.findall(text.lower()), toxic) for text, toxic in sample]
    stems = set(toxic_stems([w for w, t in words if t], [w for w, t in words if not t]))
    if not stems:
        return None
    texts, tags, held = [], [], 0
    for text, toxic in sorted(words, key=lambda x: -x[1]):
        tag = np.fromiter((toxic and is_toxic(w, stems) for w in text), np.int64, len(text))
        if toxic:
            near = np.convolve(tag, np.ones(41), "same")[: len(text)] > 0 if len(text) >= 41 else np.full(len(text), tag.any())
            text, tag = [w for w, n in zip(text, near, strict=True) if n], tag[near]
        if text and held < most_words:
            texts.append(text)
            tags.append(tag)
            held += len(text)
    return WordTagger(["clean", "toxic"], sizes=(2, 3, 4, 5, 6)).fit(texts, tags)


def judge(texts: Sequence[str | None], reader: Reader | None) -> pd.DataFrame:
    """Document scores and the character spans of toxic words.

    The score is the highest probability of any word to be toxic, so a long
    clean text isn't worse than a short one.  Empty and null texts score 0.
    """
    scores = np.zeros(len(texts))
    starts: list[list[int]] = [[] for _ in texts]
    ends: list[list[int]] = [[] for _ in texts]
    for numbers, lengths, found in reader.slabs(texts) if reader else ():
        toxic, begin = found[:, 1], np.cumsum(lengths) - lengths
        scores[numbers] = np.clip(np.maximum.reduceat(toxic, begin), 0, 1)
        for i, first, count in zip(numbers, begin, lengths, strict=True):
            if scores[i] >= 0.5:
                hits = set(np.flatnonzero(toxic[first : first + count] >= 0.5).tolist())
                # Lower-casing can change a text's length, so each word is looked up in order instead.
                spans = [m.span() for m in LETTERS.finditer(texts[i])]
                starts[i] = [spans[k][0] for k in sorted(hits) if k < len(spans)]
                ends[i] = [spans[k][1] for k in sorted(hits) if k < len(spans)]
    return pd.DataFrame({"score": scores, "starts": starts, "ends": ends})


def toxicity_of(tagger: WordTagger | None) -> Callable[[str], Column]:
    """A column function: text column to ``struct<score, starts, ends>``.

    ``starts`` and ``ends`` are the character offsets of the toxic words.
    If nothing could be learned, every text scores 0.
    """

    @F.arrow_udf(SCHEMA)
    def judge_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = reader_of(tagger)
        for texts in batches:
            yield by_slices(texts, lambda part: pa.RecordBatch.from_pandas(judge(part, reader), FIELDS, False).to_struct_array())

    return judge_texts
