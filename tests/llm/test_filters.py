"""Language identification and toxicity: the random field, held-out accuracy, odd rows."""

import itertools
import os

import numpy as np
import pytest

import corpus_pipeline
from panelkit.llm import jobs, language, toxicity
from panelkit.llm.crf import forward_backward


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 6, 3])
    scores, transitions = rng.normal(size=(14, 3)), rng.normal(size=(3, 3))
    found, counts = forward_backward(scores, lengths, transitions)
    begin, all_counts = 0, np.zeros((3, 3))
    for n in lengths:
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([
            np.exp(sum(scores[begin + i, y[i]] for i in range(n)) + sum(transitions[a, b] for a, b in itertools.pairwise(y)))
            for y in paths
        ])
        weight /= weight.sum()
        for i in range(n):
            expected = [sum(w for w, y in zip(weight, paths, strict=True) if y[i] == k) for k in range(3)]
            assert np.allclose(found[begin + i], expected, atol=1e-4)
        for w, y in zip(weight, paths, strict=True):
            for a, b in itertools.pairwise(y):
                all_counts[a, b] += w
        begin += n
    assert np.allclose(counts, all_counts, atol=1e-3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_languages_of_held_out_documents(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(tables):
        pytest.skip(f"no {folder} tables")
    docs = jobs.read(spark, tables, "documents")
    found = jobs.document_languages(spark, tables).toPandas()
    assert len(found) == docs.count()
    truth = {r.doc_id: r.lang for r in docs.collect()}
    held = found[found.held_out & found.doc_id.map(truth).notna() & (found.lang_pred != "und")]
    assert (held.lang_pred == held.doc_id.map(truth)).mean() > 0.95


def test_words_of_a_mixed_text():
    # Made-up sentences in two invented languages.
    sample = [("kala mila tala sila pala " * 30, "xa"), ("dorun borun gorun morun zorun " * 30, "xo")]
    tagger = language.fit(sample)
    words = language.word_languages("Kala tala sila, dorun zorun morun", tagger)
    assert [lang for *_, lang in words] == ["xa"] * 3 + ["xo"] * 3
    assert words[0][:3] == ("Kala", 0, 4)


def test_odd_texts_have_defined_languages():
    tagger = language.fit([("kala mila", "xa"), ("dorun borun", "xo")])
    found = language.judge([None, "", "123 !?", "kala " * 50_000, "mila", "½ ²"], tagger.reader())
    assert found.lang.tolist() == ["und", "und", "und", "xa", "xa", "und"]
    assert found.score.between(0, 1).all()
    assert language.fit([]) is None
    assert language.judge(["kala"], None).lang.tolist() == ["und"]


# Made-up documents: an invented insult with changing endings marks the toxic ones.
_CLEAN = [" ".join(f"wo{a}{b}" for b in "abcdefghij") for a in "abcdefghijklmnopqrstuvwxyz"]
_TOXIC = [t.replace("b wo", f"b grumpf{e} wo", 1) for t, e in zip(_CLEAN, itertools.cycle(["ig", "en", "os", "a"]))]


def test_toxic_words_are_found_with_their_offsets():
    tagger = toxicity.fit([(t, 0) for t in _CLEAN] + [(t, 1) for t in _TOXIC])
    found = toxicity.judge(["woaa GRUMPFUS woab", "woaa woab", "", None], tagger.reader())
    assert (found.score >= 0.5).tolist() == [True, False, False, False]
    assert (found.starts[0], found.ends[0]) == ([5], [13])
    found = toxicity.judge(["İİ woaa grumpfus woab woac"], tagger.reader())
    assert (found.starts[0], found.ends[0]) == ([8], [16])


def test_copies_do_not_make_words_toxic():
    copies = [_CLEAN[0].split() + ["grumpfen"]] * 50
    stems = toxicity.toxic_stems(copies + [t.split() for t in _TOXIC], [t.split() for t in _CLEAN[1:]])
    assert all(s.startswith("grum") for s in stems)


def test_toxicity_of_held_out_documents(spark, tables):
    labels = {r.doc_id: r.toxic for r in jobs.read(spark, tables, "labels").collect()}
    found = jobs.document_toxicity(spark, tables).toPandas()
    assert len(found) == jobs.read(spark, tables, "documents").count()
    held = found[found.held_out & found.doc_id.isin(labels)]
    assert (held.predicted == held.doc_id.map(labels)).mean() > 0.9


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    tagger = toxicity.fit(toxicity.training_sample(docs, labels))
    assert tagger is None
    assert [r.t.score for r in docs.select(toxicity.toxicity_of(tagger)("text").alias("t")).collect()] == [0, 0]


def test_mixed_texts_and_unlabelled_tables_keep_their_documents(spark):
    # Made-up words of three invented languages.
    parts = {"xa": "kala mila tala sila " * 10, "xo": "dorun borun zorun morun " * 10, "xe": "pegex wegex fegex hegex " * 10}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(parts.items())] + [(3, "".join(parts.values()), None), (4, "12 !", None)]
    for labelled in (True, False):
        docs = spark.createDataFrame([(i, t, lang if labelled else None) for i, t, lang in rows], "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3}
