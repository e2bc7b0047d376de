"""Linear-chain conditional random field over the words of a text.

A word's features are its character n-grams with the word's ends marked (so
n-grams at an end are affixes) and the whole word (the lexicon feature), each
hashed into one weight table.  Words are labelled by forward-backward over
learned transitions.  All steps are NumPy operations over many texts at once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from panelkit.llm.text import kept

LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
TOKENS_PER_SLAB = 250_000
#: Words whose features are worked out at a time.
WORDS_AT_ONCE = 10_000


@dataclass
class WordFeatures:
    """Feature numbers of a list of words: one column per n-gram size, one row per character."""

    grams: np.ndarray  # characters x sizes; 0 stands for "no such n-gram"
    starts: np.ndarray  # first row of each word
    words: np.ndarray  # feature number of each whole word

    @classmethod
    def of(cls, words: Sequence[str], sizes: Sequence[int], bits: int) -> WordFeatures:
        marked = "".join(f"{START}{w}{END}" for w in words)
        chars = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(chars))  # characters from here to the word's end
        padded = np.concatenate([chars, np.zeros(max(sizes), np.uint64)])
        code = np.zeros(len(chars), np.uint64)
        grams = np.zeros((len(chars), len(sizes)), np.int32)
        for n in range(1, max(sizes) + 1):
            code = code * np.uint64(0x9E3779B97F4A7C15) + padded[n - 1 : n - 1 + len(chars)] + np.uint64(n)
            if n in sizes:
                mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                grams[:, sizes.index(n)] = np.where(left >= n, (mixed >> np.uint64(64 - bits)) | np.uint64(1), 0)
        whole = np.fromiter((xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.int64, len(words))
        return cls(grams, ends - lengths, whole % (1 << bits) | 1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each word's feature weights, one column per label."""
        if not len(self.words):
            return np.zeros((0, weights.shape[1]), np.float32)
        by_char = sum(weights[self.grams[:, k]] for k in range(self.grams.shape[1]))
        return np.add.reduceat(by_char, self.starts, axis=0) + weights[self.words]

    def gradient(self, by_word: np.ndarray, size: int) -> np.ndarray:
        """The transpose of :meth:`scores`: spread a value per word and label over its features."""
        lengths = np.diff(np.append(self.starts, len(self.grams)))
        by_char = np.repeat(by_word, lengths, axis=0)
        out = np.empty((size, by_word.shape[1]), np.float32)
        for label in range(by_word.shape[1]):
            total = np.bincount(self.words, by_word[:, label], size)
            for k in range(self.grams.shape[1]):
                total += np.bincount(self.grams[:, k], by_char[:, label], size)
            out[:, label] = total
        out[0] = 0
        return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``scores`` holds the words of all texts end to end.  Texts are sorted by
    length and advanced together, one word position at a time.
    """
    n_labels = scores.shape[1]
    counts = np.zeros((n_labels, n_labels))
    if not len(scores):
        return scores, counts
    by_length = np.argsort(-lengths, kind="stable")
    place = np.empty(len(lengths), np.int64)
    place[by_length] = np.arange(len(lengths))
    longest = int(lengths.max())
    # how many texts reach each position, and where that position's words begin
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    begin = np.concatenate([[0], np.cumsum(active)])
    position = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    slot = begin[position] + np.repeat(place, lengths)
    likely = np.empty(scores.shape, np.float32)
    likely[slot] = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions).astype(np.float32)
    ones = np.ones((n_labels, 1), np.float32)

    ahead = np.empty_like(likely)
    state = likely[: active[0]] / (likely[: active[0]] @ ones)
    ahead[: active[0]] = state
    for t in range(1, longest):
        rows = slice(begin[t], begin[t + 1])
        state = (state[: active[t]] @ step) * likely[rows]
        state /= state @ ones
        ahead[rows] = state

    back = np.ones((len(lengths), n_labels), np.float32)
    found = np.empty_like(likely)
    for t in range(longest - 1, -1, -1):
        rows = slice(begin[t], begin[t + 1])
        now = ahead[rows] * back[: active[t]]
        found[rows] = now / (now @ ones)
        if t:
            here = back[: active[t]] * likely[rows]
            before = ahead[begin[t - 1] : begin[t - 1] + active[t]]
            through = here @ step.T
            total = (before * through) @ ones
            counts += (before / total).T @ here * step
            back[: active[t]] = through / (through @ ones)
    return found[slot], counts


class WordTagger:
    """A trained field: labels, feature weights and transition weights."""

    def __init__(self, labels: Sequence[str], sizes: Sequence[int] = (1, 2, 3, 4), bits: int = 18) -> None:
        self.labels, self.sizes, self.bits = list(labels), list(sizes), bits
        self.weights = np.zeros((1 << bits, len(self.labels)), np.float32)
        self.transitions = np.zeros((len(self.labels), len(self.labels)), np.float32)
        self.name = uuid.uuid4().hex

    def fit(self, texts: Iterable[Sequence[str]], tags: Iterable[np.ndarray], epochs: int = 12, rate: float = 0.15) -> WordTagger:
        """Maximise the conditional likelihood of the tags (label numbers) by Adam over all texts."""
        index: dict[str, int] = {}
        ids = [np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)) for words in texts]
        gold = list(tags)
        if not index:
            return self
        lengths, ids, gold = np.array([len(x) for x in ids]), np.concatenate(ids), np.concatenate(gold)
        features = WordFeatures.of(list(index), self.sizes, self.bits)
        truth = np.eye(len(self.labels), dtype=np.float32)[gold]
        inner = np.ones(len(gold), bool)
        inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
        seen = np.zeros_like(self.transitions)
        np.add.at(seen, (gold[:-1][inner[1:]], gold[1:][inner[1:]]), 1)
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.weights, self.transitions)]
        for epoch in range(1, epochs + 1):
            scores = features.scores(self.weights)[ids]
            found, counts = forward_backward(scores, lengths, self.transitions)
            rest = truth - found
            by_word = np.stack([np.bincount(ids, rest[:, k], len(index)) for k in range(len(self.labels))], axis=1)
            slopes = (features.gradient(by_word, len(self.weights)) / len(gold), (seen - counts) / len(gold))
            for values, slope, (mean, square) in zip((self.weights, self.transitions), slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                values += rate * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-7)
        return self

    def reader(self) -> Reader:
        return Reader(self)


class Reader:
    """Applies a tagger to texts, remembering the scores of words it has met (up to a bound)."""

    def __init__(self, tagger: WordTagger, bound: int = 200_000) -> None:
        self.tagger, self.bound = tagger, bound
        self.reset()

    def reset(self) -> None:
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.tagger.labels)), np.float32)

    def _scores(self, ids: np.ndarray) -> np.ndarray:
        new = list(self.index)[len(self.scores) :] if len(self.index) > len(self.scores) else []
        parts = (new[i : i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE))
        found = [WordFeatures.of(p, self.tagger.sizes, self.tagger.bits).scores(self.tagger.weights) for p in parts]
        self.scores = np.concatenate([self.scores, *found])
        return self.scores[ids]

    def slabs(self, texts: Sequence[str | None]) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Label probabilities slab by slab: text numbers, their word counts, the words' probabilities.

        Texts of similar length share a slab.  Texts without a letter are left out.
        """
        by_size = sorted((i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i]))
        numbers: list[int] = []
        parts: list[np.ndarray] = []
        held = 0
        for last, i in enumerate(by_size, 1):
            # The one capital letter whose small form has two characters would shift all later words.
            words = LETTERS.findall(texts[i].replace("İ", "i").lower())
            if words and any(map(str.isalpha, texts[i])):  # also signs such as ½ make words
                index = self.index
                known = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
                numbers.append(i)
                parts.append(known)
                held += len(known)
            if numbers and (held >= TOKENS_PER_SLAB or last == len(by_size)):
                lengths = np.array([len(p) for p in parts])
                found, _ = forward_backward(self._scores(np.concatenate(parts)), lengths, self.tagger.transitions)
                yield np.array(numbers), lengths, found
                numbers, parts, held = [], [], 0
                if len(self.index) > self.bound:
                    self.reset()


def reader_of(tagger: WordTagger | None) -> Reader | None:
    """The tagger's reader, if there is a tagger; a Python worker keeps it, with the words it has met, for its next tasks."""
    return kept(tagger.name, tagger.reader) if tagger else None
