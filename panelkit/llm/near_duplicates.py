"""Near-duplicate documents by probability Jaccard similarity of weighted word shingles.

A shingle is a run of five lower-cased words, weighted by how often the text
holds it.  Each text gets a ProbMinHash signature: every shingle sends
arrivals of a Poisson process, at a rate equal to its weight, to random signature
positions, and each position keeps the shingle that arrived first.  Two texts
agree at a position with probability equal to their similarity.  Texts that
share a band of positions are compared exactly: first with two leaders of
their bucket, then, where a bucket still holds several groups, all with all by
products of matrices, of which only links between groups leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.graph import components
from panelkit.llm.text import Memo, by_slices, hash_words, kept, scramble, window_hashes, word_hasher
from panelkit.sources.workspace import brief_shuffles, ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts with similarity 0.8 share at least one of 20 bands of 3 positions with probability 0.9999994.
BANDS, BAND_SIZE = 20, 3
TEXTS_AT_ONCE = 400
#: Texts of a band bucket that are compared in one go, and how many shingles they may have.
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000
COLUMNS_AT_ONCE = 4096
_ITEM_BITS = 44


def shingles(texts: Sequence[str | None], hasher: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, sorted by text and hash.

    A text of one to four words has one shingle, the whole text; a text
    without words has none.  At most 2**20 texts per call.
    """
    words, lengths = hash_words([t.lower() if t else t for t in texts], hasher)
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(words)) - begin[owner]
    runs = window_hashes(words, SHINGLE_WORDS)
    inside = position[: len(runs)] + SHINGLE_WORDS <= lengths[owner[: len(runs)]]
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    whole = [window_hashes(words[begin[i] : begin[i] + lengths[i]], int(lengths[i]))[0] for i in short]
    owners = np.concatenate([owner[: len(runs)][inside], short]).astype(np.uint64)
    hashes = np.concatenate([runs[inside], np.array(whole, np.uint64)])
    keys, counts = np.unique(owners << np.uint64(_ITEM_BITS) | hashes >> np.uint64(64 - _ITEM_BITS), return_counts=True)
    return (keys >> np.uint64(_ITEM_BITS)).astype(np.int64), keys & np.uint64((1 << _ITEM_BITS) - 1), counts


def signatures(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash signature of each text (a row of items; 0 where a text has none).

    All items advance arrival by arrival.  An item stops as soon as its next
    arrival would come after every position of its text has been taken.
    """
    first = np.full(n_texts * size, np.inf)
    winner = np.zeros(n_texts * size, np.uint64)
    clock = np.zeros(len(items))
    live = np.arange(len(items))
    arrival = 0
    while len(live):
        arrival += 1
        draw = scramble(items[live] + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        clock[live] -= np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[live]
        slot = owner[live] * size + (scramble(draw ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, clock[live])
        won = first[slot] == clock[live]
        winner[slot[won]] = items[live[won]]
        last = first.reshape(n_texts, size).max(axis=1)
        live = live[clock[live] < last[owner[live]]]
    return winner.reshape(n_texts, size)


def band_keys(texts: Sequence[str | None], hasher: Memo) -> list[np.ndarray | None]:
    """One hash per band of each text's signature; ``None`` for texts without words."""
    owner, items, counts = shingles(texts, hasher)
    signature = signatures(owner, items, counts, len(texts), BANDS * BAND_SIZE).reshape(len(texts), BANDS, BAND_SIZE)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.uint64(0xD6E8FEB86659FD93)
    for k in range(BAND_SIZE):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    has_words = np.bincount(owner, minlength=len(texts)) > 0
    return [row if ok else None for row, ok in zip(keys.view(np.int64), has_words, strict=True)]


def weighted_similarity(items: np.ndarray, counts: np.ndarray, cut: int) -> float:
    """Probability Jaccard similarity of two sets of weighted shingles, the second from ``cut`` on: the sum, over
    common shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i)."""
    if not 0 < cut < len(items):
        return 0.0
    every, place = np.unique(items, return_inverse=True)
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[place[:cut]], y[place[cut:]] = counts[:cut], counts[cut:]
    # For j with a y/x ratio up to i's the first term is larger, for the others the second.
    with np.errstate(divide="ignore"):
        ratio = np.where(x > 0, y / np.maximum(x, 1e-300), np.inf)
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    upto = np.searchsorted(ratio, ratio, side="right")
    below, above = np.append(0, np.cumsum(x))[upto], y.sum() - np.append(0, np.cumsum(y))[upto]
    common = (x > 0) & (y > 0)
    return float(np.sum(1 / (below[common] / x[common] + above[common] / y[common])))


def similarity(a: str | None, b: str | None, hasher: Memo) -> float:
    """Probability Jaccard similarity of two texts' weighted shingles."""
    owner, items, counts = shingles([a, b], hasher)
    return weighted_similarity(items, counts, int(np.searchsorted(owner, 1)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher = kept(word_hasher, word_hasher)
    for texts in batches:
        yield by_slices(texts, lambda part: pa.array(band_keys(part, hasher), pa.list_(pa.int64())), TEXTS_AT_ONCE)


@F.arrow_udf(T.BinaryType())
def _shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's shingles, then their counts, as 64-bit integers."""
    hasher = kept(word_hasher, word_hasher)

    def packed(part: list[str | None]) -> pa.Array:
        owner, items, counts = shingles(part, hasher)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        return pa.array([items[a:b].tobytes() + counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())

    for texts in batches:
        yield by_slices(texts, packed, TEXTS_AT_ONCE)


def most_similar(items: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """An upper bound of the similarity of all pairs of texts, which is exact for texts without repeated shingles.

    If the common shingles have shares a and b of the two texts' weights, the similarity is at most
    ab / (a + b - ab).
    """
    owner = np.repeat(np.arange(len(items)), [len(x) for x in items])
    _, column, often = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    number = np.cumsum(often > 1)[column] - 1
    part = np.concatenate([c / c.sum() for c in counts])[shared]
    owner, number = owner[shared], number[shared]
    order = np.argsort(number, kind="stable")
    owner, number, part = owner[order], number[order], part[order]
    share = np.zeros((len(items), len(items)))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(number, [first, first + COLUMNS_AT_ONCE]))
        weight = np.zeros((len(items), COLUMNS_AT_ONCE), np.float32)
        weight[owner[some], number[some] - first] = part[some]
        share += weight @ (weight > 0).astype(np.float32).T
    both = share * share.T
    return both / np.maximum(share + share.T - both, 1e-30)


def links_between(nodes: np.ndarray, roots: np.ndarray, sets: list[bytes], least: float) -> list[tuple[int, int]]:
    """Pairs of nodes at least that similar that join all groups (``roots``) which such pairs connect, no more than needed."""
    values = [np.frombuffer(x, np.int64) for x in sets]
    items, counts = [v[: len(v) // 2] for v in values], [v[len(v) // 2 :] for v in values]
    highest, roots, found = most_similar(items, counts) + 1e-5, roots.copy(), []  # far above the rounding of the bound
    for i in range(len(nodes)):
        rest = np.flatnonzero((highest[i] >= least) & (roots != roots[i]))
        rest = rest[np.argsort(-highest[i, rest], kind="stable")]
        while len(rest):
            j, rest = rest[0], rest[1:]
            if weighted_similarity(np.concatenate([items[i], items[j]]), np.concatenate([counts[i], counts[j]]), len(items[i])) >= least:
                found.append((int(nodes[i]), int(nodes[j])))
                roots[roots == roots[j]] = roots[i]
                rest = rest[roots[rest] != roots[i]]
    return found


def _links(least: float) -> Callable[[pa.Table], pa.Table]:
    def links(members: pa.Table) -> pa.Table:
        node, root = members["id"].to_numpy(), members["root"].to_numpy()
        found = np.array(links_between(node, root, members["set"].to_pylist(), least), np.int64).reshape(-1, 2)
        return pa.table({"a": found.max(axis=1), "b": found.min(axis=1)})

    return links


def _between_groups(entries: DataFrame, texts: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` between texts that share a band and are in different components so far.

    A large bucket is dealt out by pairs of blocks, so no task holds all of it.
    """
    placed = entries.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    # The leaders of a bucket of two have been compared with all of it.
    mixed = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("_lo"), F.max("root").alias("_hi")).where("n > 2 and _lo < _hi")
    members = placed.join(mixed.select("key"), "key").checkpoint()
    sets = texts.join(members.select("id").distinct(), "id", "left_semi").select("id", _shingles("text").alias("set")).checkpoint()
    sized = members.join(sets.select("id", F.octet_length("set").alias("size")), "id").groupBy("key")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / (16 * BLOCK_SHINGLES))).cast("int")
    members = members.join(sized.agg(blocks.alias("blocks")), "key")
    members = members.withColumn("block", F.pmod(F.xxhash64("id", "key"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    groups = members.join(sets, "id").groupBy("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return groups.applyInArrow(_links(least), "a long, b long").distinct()


@F.arrow_udf(T.DoubleType())
def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    hasher = kept(word_hasher, word_hasher)
    for left, right in batches:
        # One pair of texts at a time is a Python object.
        yield pa.array([similarity(a.as_py(), b.as_py(), hasher) for a, b in zip(left, right, strict=True)], pa.float64())


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are at least that similar."""
    left = pairs.join(texts, pairs["a"] == texts["id"]).select("a", "b", F.col("text").alias("text_a"))
    both = left.join(texts, left["b"] == texts["id"]).select("a", "b", "text_a", "text")
    return both.where(_similarity("text_a", "text") >= least).select("a", "b")


def _classes(docs: DataFrame, id_col: str, text_col: str, least: float) -> tuple[DataFrame, DataFrame]:
    """``(id, node)`` of every row, and of every distinct text ``(node, class_id, kept)``.

    A node is a text's hash, and ``kept`` the ``id`` and ``node`` of the one row of its class to keep.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
        facts = rows.select("id", "node", _bands("text").alias("keys")).checkpoint()
        texts = rows.groupBy(F.col("node").alias("id")).agg(F.first("text").alias("text"))
        nodes = facts.groupBy(F.col("node").alias("id")).agg(F.min("id").alias("first_id"), F.first("keys").alias("keys"))
        entries = nodes.select("id", F.explode("keys").alias("key"))
        leaders = (
            entries.groupBy("key")
            .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min(F.struct(F.xxhash64("id", "key"), "id")).alias("other"))
            .where("n > 1")
            .select("key", "first", F.col("other.id").alias("other"))
        )
        found = entries.join(leaders, "key").select("id", "first", "other").distinct().checkpoint()

        pairs = found.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
        links = _verified(pairs, texts, least).checkpoint()
        roots = components(links)
        # Second partners, for those not yet in one component with them.
        more = found.where("id <> other and first <> other").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
        more = more.join(roots.select(F.col("id").alias("a"), F.col("root").alias("root_a")), "a", "left")
        more = more.join(roots.select(F.col("id").alias("b"), F.col("root").alias("root_b")), "b", "left")
        apart = more.where("coalesce(root_a, a) <> coalesce(root_b, b)").select("a", "b")
        roots = components(links.union(_verified(apart, texts, least)))
        # Then all others that share a band and are still apart.
        rest = _between_groups(entries, texts, roots, least)
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(rest))

    classes = nodes.select("id", "first_id").join(roots, "id", "left").select("id", "first_id", F.coalesce("root", "id").alias("root"))
    first = F.min(F.struct(F.col("first_id").isNull(), F.col("first_id").alias("id"), F.col("id").alias("node"))).alias("kept")
    classes = classes.join(classes.groupBy("root").agg(F.min("first_id").alias("class_id"), first), "root")
    return facts.select("id", "node"), classes.select(F.col("id").alias("node"), "class_id", "kept")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(id_col, class_id)`` for every row: the smallest id among the documents it is linked with.

    Equal texts are linked, as are texts found to be at least ``least``
    similar, directly or through others; a null text counts as empty.  A
    text without a partner is its own class, and a class whose rows all lack
    an id has a null ``class_id``.

    Equal texts are one node from the start.  In each band, texts that share
    a key are compared with one of them, then, if they are still unlinked,
    with another that differs from band to band, and at last with all others.
    That last step multiplies matrices inside the tasks; what leaves them is at
    most one link for each text.
    """
    facts, classes = _classes(docs, id_col, text_col, least)
    return facts.join(classes, "node").select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the first by id, with all its columns.

    A repeated row stays once.  Different texts that share an id are judged
    one by one.  Of a class whose rows all lack an id, one row stays.
    """
    facts, classes = _classes(docs, id_col, text_col, SIMILARITY)
    rows = facts.join(classes, "node").where(~(F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("node") == F.col("kept.node"))))
    dropped = rows.select(F.col("id").alias("_id"), F.col("node").alias("_node")).distinct()
    node = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    kept = docs.join(dropped, (node == F.col("_node")) & F.col(id_col).eqNullSafe(F.col("_id")), "left_anti")
    return kept.dropDuplicates([id_col, text_col])
