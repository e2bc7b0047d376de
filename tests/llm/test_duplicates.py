"""Near duplicates and shared passages against brute-force versions."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from panelkit.llm import jobs, near_duplicates, passages
from panelkit.llm.graph import components
from panelkit.llm.text import word_hasher


def _shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _similarity(x, y):
    every = set(x) | set(y)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in every) for i in set(x) & set(y))


def _classes(pairs, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_similarity_and_signatures_agree_with_the_definition():
    rng, hasher = random.Random(1), word_hasher()
    for n in (3, 20, 200):
        a = [rng.choice("abcdefghij") for _ in range(n)]
        b = a[: n // 2] + ["zz"] + a[n // 2 :] + a[:10]
        a, b = " ".join(a), " ".join(b)
        exact = _similarity(_shingles(a), _shingles(b))
        assert near_duplicates.similarity(a, b, hasher) == pytest.approx(exact)
        owner, items, counts = near_duplicates.shingles([a, b], hasher)
        one, two = near_duplicates.signatures(owner, items, counts, 2, 4000)
        assert abs((one == two).mean() - exact) < 0.04


def test_components_of_a_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (201, 200)]
    found = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}


def _shuffles_on_disk(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName().split("_") for i in range(files.size())]
    return {name[1] for name in names if name[0] == "shuffle"}


def test_steps_remove_their_shuffles_on_disk(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 3 : 50 + i % 5])) for i in range(40)], "doc_id long, text string")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, configured = _shuffles_on_disk(spark), spark.conf.get(setting, None)
    found = near_duplicates.near_duplicate_classes(docs)
    end = time.monotonic() + 20  # Spark removes the files in the background
    while len(left := _shuffles_on_disk(spark) - before) > 3 and time.monotonic() < end:
        time.sleep(0.2)
    assert len(left) <= 3  # a stage that was no longer needed may have written after that
    assert spark.conf.get(setting, None) == configured
    assert [r.class_id for r in found.collect()] == [0] * 40 == [r.class_id for r in found.collect()]


def test_pipeline_stages_remove_their_shuffle_files(spark, small_tables, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(str(k), lambda spark, docs, tables_dir: docs.dropDuplicates()) for k in range(5)])
    before = _shuffles_on_disk(spark)
    assert corpus_pipeline.run(spark, small_tables).count() == jobs.read(spark, small_tables, "documents").distinct().count()
    end = time.monotonic() + 20
    while len(left := _shuffles_on_disk(spark) - before) > 3 and time.monotonic() < end:
        time.sleep(0.2)
    assert len(left) <= 3


def test_classes_equal_all_pairs(spark, tables):
    texts = {r.doc_id: _shingles(r.text) for r in jobs.read(spark, tables, "documents").collect()}
    holders = defaultdict(list)
    for i, s in texts.items():
        for shingle in s:
            holders[shingle].append(i)
    near = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    pairs = [(a, b) for a, b in near if 2 * len(texts[a] & texts[b]) > len(texts[a]) and _similarity(texts[a], texts[b]) >= 0.8]
    found = {r.doc_id: r.class_id for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert found == _classes(pairs, texts)


def test_bound_is_exact_without_repeats_and_links_join_what_is_similar():
    rng, hasher = random.Random(4), word_hasher()
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(base) if rng.random() < 0.01 * (k % 9) else w for w in base) for k in range(60)]
    texts += [t + " " + " ".join(base[:12]) * (k % 3) for k, t in enumerate(texts[:20])]  # with repeated shingles
    exact = np.array([[near_duplicates.similarity(a, b, hasher) for b in texts] for a in texts])
    sets = []
    for text in texts:
        _, items, counts = near_duplicates.shingles([text], hasher)
        sets.append((items.astype(np.int64), counts))
    bound = near_duplicates.most_similar([x for x, _ in sets], [c for _, c in sets])
    np.fill_diagonal(bound, 1)  # a text is never compared with itself
    assert (bound >= exact - 1e-5).all()
    plain = [i for i, (_, counts) in enumerate(sets) if counts.max() == 1]
    assert np.abs(bound - exact)[np.ix_(plain, plain)].max() < 1e-5
    nodes, packed = np.arange(len(texts)), [x.tobytes() + c.tobytes() for x, c in sets]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if exact[a, b] >= 0.8]
    links = near_duplicates.links_between(nodes, nodes, packed, 0.8)
    assert _classes(links, nodes.tolist()) == _classes(pairs, nodes.tolist())
    assert len(links) == len(texts) - len(set(_classes(pairs, nodes.tolist()).values()))
    assert near_duplicates.links_between(nodes, np.zeros_like(nodes), packed, 0.8) == []


def test_different_texts_under_one_id_are_judged_one_by_one(spark):
    copied, own = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    docs = spark.createDataFrame([(1, copied), (2, copied + " end"), (2, own), (2, own)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()) == [(1, copied), (2, own)]


def test_odd_documents_have_defined_classes(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, " "), (6, "one two"), (7, "ONE TWO"), (None, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, class_id string")
    found = sorted(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()), key=str)
    assert found == sorted([(1, 1), (1, 1), (2, 1), (None, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 6), (None, None)], key=str)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "6", "None"]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def _shared_words(texts):
    """Positions of all words in runs of 50 that another document holds too."""
    holders = defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - 49):
            holders[tuple(words[k : k + 50])].add(i)
    return {
        i: {k + j for k in range(len(words) - 49) if len(holders[tuple(words[k : k + 50])]) > 1 for j in range(50)}
        for i, words in texts.items()
    }


def _covered(rows):
    out = defaultdict(set)
    for r in rows:
        out[r.doc_id] |= set(range(r.start_word, r.end_word))
    return out


def test_passages_equal_all_windows(spark, tables):
    texts = {r.doc_id: r.text.split() for r in jobs.read(spark, tables, "documents").collect()}
    found, expected = _covered(jobs.repeated_passages(spark, tables).collect()), _shared_words(texts)
    assert {i: s for i, s in expected.items() if s} == dict(found)


def test_passages_of_odd_documents(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, short = words(50), words(49)
    rows = [
        (1, words(3) + passage + words(40)), (2, passage), (3, passage * 3 + words(5)), (4, words(5) + short + words(5)),
        (5, short), (6, words(200)), (7, ["a"] * 500), (8, ["a"] * 80), (None, passage),
    ]
    docs = spark.createDataFrame([(i, " ".join(w), 0, "clash") for i, w in rows] + [(9, None, 0, ""), (10, "", 0, "")],
                                 "doc_id long, text string, n_chars long, start_word string")
    expected = _shared_words({i: w for i, w in rows if i})
    assert {i: s for i, s in expected.items() if s} == dict(_covered(passages.shared_passages(docs).collect()))
    kept = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert set(kept) == {1, 3, 4, 5, 6, 7, 9, 10, None}  # 2 and 8 held nothing of their own
    assert kept[1].text == " ".join(rows[0][1])
    assert kept[3].text == " ".join(rows[2][1][-5:])
    assert kept[3].n_chars == len(kept[3].text)
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_suffixes_with_neighbours_in_any_batches():
    rng = random.Random(7)
    for size in (1, 2, 3, 50):
        rows = sorted((rng.randrange(12), rng.randrange(4), k) for k in range(30))
        frame = pd.DataFrame(rows, columns=["head", "id", "position"])
        batches = [frame.iloc[i : i + size] for i in range(0, len(frame), size)]
        found = [tuple(r) for part in passages._with_neighbours(iter(batches)) for r in part.itertuples(index=False)]
        texts = defaultdict(set)
        for head, i, _ in rows:
            texts[head].add(i)
        assert found == [r for r in rows if len(texts[r[0]]) > 1 or r[0] in (rows[0][0], rows[-1][0])]


def _numbered(rng, n):
    """Made-up words."""
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def _passages(spark, texts):
    return spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")


def test_words_are_cut_only_where_a_smaller_id_holds_them(spark):
    rng = random.Random(4)
    texts, expected = {}, {}
    for n, (low, high) in enumerate([(0, 60), (60, 120), (40, 80)] * 5):  # the last is too short to be a passage
        passage, own, lead, k = _numbered(rng, 120), _numbered(rng, 30), _numbered(rng, 7), 10 * n
        texts |= {k + 1: passage[low:high] + own, k + 5: passage, k + 9: lead + passage}
        rest = passage if high - low < 50 else passage[:low] + passage[high:]
        expected |= {k + 1: texts[k + 1], k + 5: rest, k + 9: lead}
    kept = passages.drop_repeated_passages(_passages(spark, texts)).collect()
    assert {r.doc_id: r.text.split() for r in kept} == expected


def test_passages_that_end_in_a_frequent_phrase(spark):
    rng = random.Random(5)
    phrase = _numbered(rng, 49)
    texts = {i: _numbered(rng, 20) + phrase + _numbered(rng, 20) for i in range(400)}
    for i in range(400, 480, 2):
        own = _numbered(rng, 5)
        texts |= {j: _numbered(rng, 20) + own + phrase + _numbered(rng, 20) for j in (i, i + 1)}
    found = _covered(passages.shared_passages(_passages(spark, texts)).collect())
    assert dict(found) == {i: s for i, s in _shared_words(texts).items() if s}
    assert all(found[i] >= set(range(20, 74)) for i in range(400, 480))


def test_passages_do_not_depend_on_the_number_of_partitions(spark):
    rng, texts = random.Random(6), {}
    for i in range(0, 40, 2):  # one text repeats a phrase after and before other words, the next holds one of these places
        phrase, leads = _numbered(rng, 48), [_numbered(rng, 4) for _ in range(40)]
        texts[i] = [w for lead in leads for w in _numbered(rng, 3) + lead + phrase]
        texts[i + 1] = _numbered(rng, 9) + leads[7] + phrase + _numbered(rng, 30)
    docs, before = _passages(spark, texts), spark.conf.get("spark.sql.shuffle.partitions")
    expected = {i: s for i, s in _shared_words(texts).items() if s}
    try:
        for parts in (1, 7, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert dict(_covered(passages.shared_passages(docs).collect())) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _changed(rng, words, n):
    out = list(words)
    for i in rng.sample(range(5, len(words) - 5, 10), n):
        out[i] = f"x{rng.randrange(10**9)}"
    return out


def test_near_copies_in_a_family_of_less_similar_texts(spark):
    rng, hasher = random.Random(8), word_hasher()
    base, texts = _numbered(rng, 240), {}
    for i in range(0, 160, 2):  # made-up texts from one template, in pairs that are more alike
        texts[i] = _changed(rng, base, 4)
        texts[i + 1] = _changed(rng, texts[i], 3)
    joined = {i: " ".join(w) for i, w in texts.items()}
    pairs = [(a, b) for a in texts for b in texts if a < b and near_duplicates.similarity(joined[a], joined[b], hasher) >= 0.8]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_passages(spark, texts)).collect()}
    assert found == _classes(pairs, texts)


def test_near_copies_without_ids_stay_once(spark):
    rng = random.Random(9)
    base = _numbered(rng, 240)
    rows = [(None, " ".join(w)) for w in (base, _changed(rng, base, 1), _changed(rng, base, 1), _numbered(rng, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.text for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 2 and rows[3][1] in kept


def test_different_texts_under_one_id_keep_their_own_words(spark):
    shared, own = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(70))
    docs = spark.createDataFrame([(1, shared + " x"), (2, own), (2, "y " + shared), (None, shared)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text.strip()) for r in passages.drop_repeated_passages(docs).collect())
    assert found == [("1", shared + " x"), ("2", own), ("2", "y"), ("None", shared)]
