"""Passages of many words that several documents share, found by their windows of ``MIN_WORDS`` words.

Two documents share a passage if they hold a window of ``MIN_WORDS`` words in
common.  A suffix array of all words of all texts would cost too much, so only
the suffixes at minimisers are kept: positions whose hash of ``SEED_WORDS`` words is
the smallest among ``WINDOW`` neighbouring positions.  The choice depends on
the words alone, and every window holds a minimiser with the ``HEAD_WORDS``
words after it, so a shared window has a shared head.  The suffixes are sorted
by head, and neighbours of different texts with one head are extended to the
left and right: every window around the head is compared by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.text import hash_words, kept, scramble, window_hashes, word_hasher
from panelkit.sources.workspace import ensure_checkpoint_dir

MIN_WORDS = 50
WINDOW = 20
SEED_WORDS = MIN_WORDS - 2 * (WINDOW - 1)
#: Any run of this many words holds a minimiser with all its seed.
HEAD_WORDS = SEED_WORDS + WINDOW - 1
WORDS_PER_SLAB = 250_000


def _windows(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` neighbours."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = pick(out[:-step], out[step:])
        width += step
    return out


def _mixed(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[starts + k]
    return scramble(out)


def minimisers(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word position and place in ``words`` of every minimiser.

    ``words`` holds the word hashes of all texts end to end.  A minimiser
    counts if ``HEAD_WORDS`` words of its text are left.
    """
    none = np.empty(0, np.int64)
    if len(words) < HEAD_WORDS + WINDOW:
        words = np.concatenate([words, np.zeros(HEAD_WORDS + WINDOW - len(words), np.uint64)])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    if not len(owner):
        return none, none, none
    begin = np.cumsum(lengths) - lengths
    seeds = _mixed(words, np.arange(len(words) - SEED_WORDS + 1), SEED_WORDS)
    far = np.full(WINDOW - 1, np.uint64(2**64 - 1))
    # the largest of the smallest seeds of all windows around a position is its own seed if one window chose it
    smallest = _windows(np.concatenate([far, seeds, far]), WINDOW, np.minimum)
    kept = np.flatnonzero(_windows(smallest, WINDOW, np.maximum) == seeds)
    kept = kept[kept < len(owner)]
    position = kept - begin[owner[kept]]
    whole = position + HEAD_WORDS <= lengths[owner[kept]]
    return owner[kept[whole]], position[whole], kept[whole]


def _slabs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames whose texts hold a bounded number of words (or are one text)."""
    for frame in batches:
        if len(frame):
            words = frame["text"].str.len().fillna(0).cumsum() // (6 * WORDS_PER_SLAB)
            for _, part in frame.groupby(words, sort=False):
                yield part


def _seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = kept(word_hasher, word_hasher)
    for frame in _slabs(batches):
        words, lengths = hash_words(frame["text"], hasher)
        owner, position, place = minimisers(words, lengths)
        head = _mixed(words, place, HEAD_WORDS).view(np.int64)
        yield pd.DataFrame({"head": head, "id": frame["id"].to_numpy()[owner], "position": position.astype(np.int32)})


def _with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of suffixes sorted by head and id, those whose head another text has too.

    Suffixes of the first and the last head are always kept, as the partition
    before or after may hold more of them.  The windows tell whether one does.
    """
    known, held = None, None  # the last head found to be shared; suffixes of the last one that isn't yet
    for frame in batches:
        if not len(frame):
            continue
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        head, ids = rows["head"].to_numpy(), rows["id"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
        ends = np.append(starts[1:], len(rows))
        known = head[0] if known is None else known
        shared = (ids[starts] != ids[ends - 1]) | (head[starts] == known)
        if shared[-1]:
            known, held = head[-1], None
        else:
            held = rows.iloc[starts[-1] :]
        yield rows[np.repeat(shared, ends - starts)]
    if held is not None:
        yield held


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of ``MIN_WORDS`` words around the shared heads of each text, in runs of neighbouring starts.

    A window belongs to the first shared head at or after its start, so each
    is given once and copies of a passage have the same runs but for its ends.
    """
    hasher = kept(word_hasher, word_hasher)
    for frame in _slabs(batches):
        words, lengths = hash_words(frame["text"], hasher)
        hashes = window_hashes(words, MIN_WORDS)
        owner = np.repeat(np.arange(len(frame)), frame["positions"].str.len().to_numpy())
        position = np.concatenate(frame["positions"].to_list()).astype(np.int64)
        before = np.where(np.diff(owner, prepend=-1) == 0, np.roll(position, 1), -1)
        start = np.maximum(np.maximum(position - (WINDOW - 1), before + 1), 0)
        count = np.minimum(position, lengths[owner] - MIN_WORDS) + 1 - start
        owner, start, count = (x[count > 0] for x in (owner, start, count))
        if not len(start):
            continue
        place = (np.cumsum(lengths) - lengths)[owner] + start
        ends = np.cumsum(count)
        every = hashes[np.repeat(place - ends + count, count) + np.arange(ends[-1])].view(np.int64)
        # The first and the last window overlap, so together they hold all words of the run.
        run = scramble(hashes[place] * np.uint64(0x9E3779B97F4A7C15) + scramble(hashes[place + count - 1] + count.astype(np.uint64)))
        yield pd.DataFrame({
            "run": run.view(np.int64), "id": frame["id"].to_numpy()[owner], "start": start.astype(np.int32),
            "windows": np.split(every, ends[:-1]),
        })


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, start_word, end_word, first_id)``: every passage that another document holds too.

    Words are separated by white space and counted from 0; ``end_word`` is
    exclusive.  A passage is made of windows of ``MIN_WORDS`` words, and
    ``first_id`` is the smallest id of the documents that hold each of these
    windows whole, so ``first_id = id_col`` marks the copy to keep.
    Overlapping windows with the same ``first_id`` are merged; passages with
    different ones can overlap.  Ids are integers.  Rows with a null id or
    text take no part; rows that share an id are one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    seeds = rows.mapInPandas(_seeds, "head long, id long, position int")
    suffixes = seeds.repartitionByRange("head", "id").sortWithinPartitions("head", "id")
    found = suffixes.mapInPandas(_with_neighbours, seeds.schema)
    by_text = found.groupBy("id").agg(F.sort_array(F.collect_set("position")).alias("positions"))
    runs = rows.join(by_text, "id").select("id", "text", "positions").mapInPandas(_runs, "run long, id long, start int, windows array<long>")

    # Equal runs are counted once, however many documents hold them.
    once = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.first("windows").alias("windows"))
    windows = once.select("run", "first", "last", F.posexplode("windows").alias("offset", "window"))
    holders = Window.partitionBy("window")
    parts = windows.select("run", "offset", F.min("first").over(holders).alias("keeper"), F.max("last").over(holders).alias("last"))
    # All windows of a run overlap, so those of one keeper cover all words from the first to the last.
    parts = parts.where("keeper < last").groupBy("run", "keeper").agg(F.min("offset").alias("from"), F.max("offset").alias("to"))
    spans = runs.select("run", "id", "start").join(parts, "run").select(
        "id", (F.col("start") + F.col("from")).alias("start_word"), (F.col("start") + F.col("to") + MIN_WORDS).alias("end_word"), "keeper"
    )
    return merged(spans).select(F.col("id").alias(id_col), "start_word", "end_word", F.col("keeper").alias("first_id"))


def merged(spans: DataFrame) -> DataFrame:
    """Overlapping spans of one text and keeper joined into one."""
    order = Window.partitionBy("id", "keeper").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_word") <= reach, 0).otherwise(1)
    numbered = spans.groupBy("id", "keeper", "start_word").agg(F.max("end_word").alias("end_word")).withColumn("_new", opens)
    numbered = numbered.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "keeper", "_group").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))


def cut(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the words of the given spans (and the white space after them)."""
    words = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, done = [], 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if end > done:
            kept.append(text[words[done] if done else 0 : words[max(start, done)]])
            done = end
    return "".join(kept) + text[words[done] :]


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else cut(t, list(s), list(e)) for t, s, e in zip(texts, starts, ends, strict=True)], dtype=object)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_key``: the id, or for further texts under one id a number of their own above usual ids."""
    node = F.xxhash64(text_col)
    shared = docs.groupBy(F.col(id_col).alias("_id")).agg(F.min(node).alias("_first"), F.max(node).alias("_last")).where("_first < _last").checkpoint()
    own = F.col(id_col).cast("long")
    if shared.isEmpty():
        return docs.withColumn("_key", own)
    further = F.lit(1 << 62) + F.xxhash64(id_col, text_col).bitwiseAND((1 << 61) - 1)
    found = docs.join(shared, docs[id_col] == shared["_id"], "left")
    return found.withColumn("_key", F.when(node != F.col("_first"), further).otherwise(own)).select(*docs.columns, "_key")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents without passages that a document of smaller id keeps.

    Documents of which nothing is left are dropped; all others stay, and
    ``length_col``, if there is one, follows the text.  Different texts under
    one id are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = _keyed(docs, id_col, text_col)
    later = shared_passages(keyed.select("_key", text_col), "_key", text_col).where("first_id <> _key")
    spans = later.groupBy(F.col("_key").alias("_id")).agg(F.collect_list(F.struct("start_word", "end_word")).alias("_spans"))
    rest = keyed.join(spans, F.col("_key") == F.col("_id"), "left").withColumn(
        text_col, _cut(text_col, "_spans.start_word", "_spans.end_word")
    )
    rest = rest.where(F.col("_id").isNull() | F.col(text_col).rlike(r"\S"))
    if length_col in docs.columns:
        rest = rest.withColumn(length_col, F.when(F.col("_id").isNull(), F.col(length_col)).otherwise(F.length(text_col)))
    return rest.select(*docs.columns)
