"""Packing: ids, gapless sequences, little padding, odd rows."""

import os
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa

from panelkit.llm import jobs, near_duplicates, packing


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(5)
    for n in (0, 1, 2, 7, 300):
        sizes = np.array([rng.choice([1024, 1, rng.randint(1, 1024)]) for _ in range(n)], np.int64)
        bins, offsets = packing.first_fit_decreasing(sizes, 1024)
        used: list[int] = []
        for i in np.argsort(-sizes, kind="stable"):
            b = next((k for k, u in enumerate(used) if u + sizes[i] <= 1024), len(used))
            used += [0] * (b == len(used))
            assert (bins[i], offsets[i]) == (b, used[b])
            used[b] += int(sizes[i])


def test_chunks_give_the_ids_of_whole_texts():
    encoder, rng = packing.Encoder(jobs.tokenizer_file("byte_bpe_50k.json")), random.Random(0)
    parts = ["a", "B", " ", "  ", "\n", "\t", " ", "　", "'s", "1", "é", "漢", "😀", ".", "\x1c", "<|endoftext|>", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_words_are_tokenised_once_whatever_mark_follows():
    encoder, rng = packing.Encoder(jobs.tokenizer_file("byte_bpe_50k.json")), random.Random(1)
    encoder.encode([" word word, word. word!"])
    assert set(encoder.known) == {" word", ",", ".", "!"}
    parts = ["l", "Word", "é", "ž", "ж", "ª", "×", "'", "'s", "'ll", ",", "_", "-", "1", "—", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_a_repeated_word_is_looked_up_once_for_all_texts():
    class Counted(dict):
        looked_up = 0

        def get(self, *key):
            self.looked_up += 1
            return super().get(*key)

    encoder = packing.Encoder(jobs.tokenizer_file("byte_bpe_50k.json"))
    encoder.known = Counted()
    texts = [" word" * 1000, None, " word, word", ""]
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]
    assert encoder.known.looked_up == 2
    assert encoder.encode([None, ""]) == [b"", b""]


def _check(packed, docs):
    by_doc = {}
    encoder = packing.Encoder(jobs.tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in docs:
        by_doc.setdefault(doc_id, encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 1024
    for r in packed.itertuples():
        ids = by_doc[None if np.isnan(r.doc_id) else r.doc_id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    assert packed.length.sum() == sum(len(by_doc[i]) for i, _ in docs)


def test_every_id_lies_in_one_piece(spark, tables):
    docs = [(r.doc_id, r.text) for r in jobs.read(spark, tables, "documents").collect()]
    packed = jobs.pack_corpus(spark, tables).toPandas()
    _check(packed, docs)
    assert packed.length.sum() / (1024 * packed.sequence_id.nunique()) > 0.98


def test_odd_documents_are_packed(spark):
    rows = [(1, None), (2, ""), (3, "a b " * 5000), (4, "x"), (4, "x"), (None, "y")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, length string")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), group_size=2, with_ids=True)
    found = packed.toPandas()
    _check(found, rows)
    assert (found.token_ids.str.len() == found.length).all()
    assert packing.pack_documents(docs.limit(0), jobs.tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_a_worker_forgets_the_encoder_when_it_turns_to_other_work():
    encoder = weakref.ref(packing.encoder_of(jobs.tokenizer_file("byte_bpe_50k.json"), 0))
    assert encoder() is packing.encoder_of(jobs.tokenizer_file("byte_bpe_50k.json"), 0)
    list(near_duplicates._bands.func(iter([pa.array(["a few words"])])))
    assert encoder() is None
