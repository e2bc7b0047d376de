"""SentencePiece ids against the sentencepiece library, and round trips."""

import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from panelkit.llm import jobs, pieces


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_file("piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(path):
    model, library = pieces.PieceTransducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    encode, rng = model.encoder(), random.Random(0)
    parts = ["a", "B", " ", "  ", "\n", "\t", "▁", "ing", "the", "th", "an", "on", "'s", "1", "é", "漢", "😀", ".", "<s>", "<0x41>", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + ["e" * 500, "a" * 77, " " * 40]
    for text, ids in zip(texts, library.encode(texts), strict=True):
        assert encode(text).tolist() == ids
        assert model.decode(ids) == library.decode(ids)


def test_words_are_encoded_once_whatever_mark_follows(path):
    model, library = pieces.PieceTransducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert model.words.findall("▁word,▁word.▁(word)▁") == ["▁word", ",", "▁word", ".", "▁(", "word", ")", "▁"]
    assert pieces.encoder_of(model) is pieces.encoder_of(pieces.PieceTransducer(path))
    encode, rng = pieces.encoder_of(model), random.Random(1)
    parts = ["l", "Word", "é", "ж", "'", "'s", ",", "...", "_", "-", "](", "1", "—", " ", "\n", "漢", "据数"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    assert [encode(text).tolist() for text in texts] == library.encode(texts)


def test_characters_that_pieces_join():
    assert pieces.joined_characters(["ab", "bc", "▁d", "de", ",.", "x"]) == {"a", "b", "c"}
    assert pieces.joined_characters(["a", "▁b"]) == set()


def test_unigram_path_is_the_lightest(path):
    model = pieces.PieceTransducer(path)
    model.merges = False
    model.ids = {"a": 0, "b": 1, "ab": 2, "ba": 3}
    model.scores[:4] = [-1.0, -1.0, -2.5, -0.5]
    model.arcs = model.weigh()
    assert model.shortest_path("aba", {}) == [0, 3]
    assert model.shortest_path("ab", {}) == [0, 1]


def test_documents_round_trip(spark, tables):
    texts = {r.doc_id: r.text for r in jobs.read(spark, tables, "documents").collect()}
    assert {r.doc_id: r.decoded for r in jobs.piece_ids(spark, tables).collect()} == texts


def test_lists_of_ids_cost_little_more_than_their_decoding(spark, path):
    model = pieces.PieceTransducer(path)
    ids = model.encoder()("some plain words " * 20_000).tolist()
    lists, decode = pa.array([ids] * 10, pa.list_(pa.int32())), pieces.decode_with(model).func

    def seconds(job):
        begin = time.process_time()
        job()
        return time.process_time() - begin

    plain = min(seconds(lambda: [model.decode(ids) for _ in range(10)]) for _ in range(3))
    assert min(seconds(lambda: list(decode(iter([lists])))) for _ in range(3)) < 4 * plain


def test_odd_texts(spark, path):
    model = pieces.PieceTransducer(path)
    rows = spark.createDataFrame([(None,), ("",), ("x" * 100_000,), (" a ",), (" a ",)], "text string")
    found = rows.select("text", pieces.encode_with(model)("text").alias("ids")).select("text", pieces.decode_with(model)("ids").alias("back"))
    assert all(r.text == r.back for r in found.collect())
    assert found.limit(0).count() == 0
