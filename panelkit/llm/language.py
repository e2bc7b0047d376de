"""Language identification of words and whole texts, including code-switched ones."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.crf import LETTERS, Reader, WordTagger, reader_of
from panelkit.llm.text import by_slices

UNKNOWN = "und"
SCHEMA = "lang string, score double"
FIELDS = pa.schema([("lang", pa.string()), ("score", pa.float64())])


def training_sample(docs: DataFrame, per_language: int = 150) -> list[tuple[str, str]]:
    """``(text, lang)`` of at most ``per_language`` documents of each language, chosen by hashed id.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Only ids and languages
    are sorted; the chosen texts are then read by id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang is not null and text is not null")
    chosen = known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    rows = known.where(F.col("doc_id").isin(ids)).select("doc_id", "text", "lang").collect() if ids else []
    return [(r.text, r.lang) for r in sorted(rows, key=lambda r: (str(r.doc_id), r.lang, r.text))]


def fit(sample: Sequence[tuple[str, str]], run: int = 25, runs: int = 4, most_words: int = 250_000) -> WordTagger | None:
    """Train on labelled texts; ``None`` if they hold no words.

    Texts are cut into runs of ``run`` words, and ``runs`` shuffled runs are
    joined into one training text, so the field learns how languages follow
    each other in mixed text.  Training uses at most ``most_words`` words.
    """
    labels = sorted({lang for _, lang in sample})
    pieces = []
    for text, lang in sample:
        words = LETTERS.findall(text.lower())
        pieces += [(words[i : i + run], labels.index(lang)) for i in range(0, len(words), run)]
    if not pieces:
        return None
    random.Random(7).shuffle(pieces)
    pieces = pieces[: max(1, most_words // run)]
    texts, tags = [], []
    for i in range(0, len(pieces), runs):
        group = pieces[i : i + runs]
        texts.append([w for words, _ in group for w in words])
        tags.append(np.concatenate([np.full(len(words), label) for words, label in group]))
    return WordTagger(labels).fit(texts, tags)


def judge(texts: Sequence[str | None], reader: Reader | None) -> pd.DataFrame:
    """The language of most words (by summed probability) and its share of all words."""
    langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for numbers, lengths, found in reader.slabs(texts) if reader else ():
        share = np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
        langs[numbers] = np.array(reader.tagger.labels, object)[share.argmax(axis=1)]
        scores[numbers] = np.clip(share.max(axis=1), 0, 1)
    return pd.DataFrame({"lang": langs, "score": scores})


def language_of(tagger: WordTagger | None) -> Callable[[str], Column]:
    """A column function: text column to ``struct<lang, score>``.

    Null texts and texts without a letter get ``und`` with score 0, as does
    every text when nothing could be learned.  Of equally likely languages the
    first by name counts.
    """

    @F.arrow_udf(SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = reader_of(tagger)
        for texts in batches:
            yield by_slices(texts, lambda part: pa.RecordBatch.from_pandas(judge(part, reader), FIELDS, False).to_struct_array())

    return identify


def certainty(texts: Sequence[str | None], reader: Reader | None) -> np.ndarray:
    """How sure the languages of a text's single words are on average, whichever they are; 0 without letters.

    When nothing could be learned, every text with letters gets 1.
    """
    if reader is None:
        return np.array([float(any(map(str.isalpha, t or ""))) for t in texts])
    out = np.zeros(len(texts))
    for numbers, lengths, found in reader.slabs(texts):
        out[numbers] = np.add.reduceat(found.max(axis=1), np.cumsum(lengths) - lengths) / lengths
    return out


def certainty_of(tagger: WordTagger | None) -> Callable[[str], Column]:
    """A column function: text column to its :func:`certainty`."""

    @F.arrow_udf("double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = reader_of(tagger)
        for texts in batches:
            yield by_slices(texts, lambda part: pa.array(certainty(part, reader), pa.float64()))

    return measure


def word_languages(text: str, tagger: WordTagger) -> list[tuple[str, int, int, str]]:
    """Each word of one text with its start, end and language, for reviewing mixed texts."""
    spans = [(m.start(), m.end()) for m in LETTERS.finditer(text)]
    out = []
    for _, _, found in tagger.reader().slabs([text]):
        out = [(text[a:b], a, b, tagger.labels[k]) for (a, b), k in zip(spans, found.argmax(axis=1), strict=False)]
    return out
