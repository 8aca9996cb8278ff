"""Quality, mixing, URL lists and tokens."""

import base64
import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from conftest import spark_rows
from corpus_rows import documents, no_documents, texts

from cadenza.llm import lengths, mixing, pieces, queries, url_lists


def test_quality_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = queries.text_quality(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert len(rows) > 500 and right >= 0.97 * len(rows)


def test_quality_of_odd_texts(spark, documents, no_documents):
    from cadenza.llm.quality import quality_scores

    labels = spark.createDataFrame([(0, 1), (1, 1), (3, 0), (4, None)], "doc_id long, quality int")
    scores = quality_scores(documents, labels).collect()
    assert len(scores) == documents.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality_scores(no_documents, labels).count() == 0


def test_mix_meets_its_targets(documents, no_documents, texts):
    rows = mixing.mix_sources(documents).collect()
    sources = {i: None if i % 7 == 0 else f"s{i % 3}" for i in range(len(texts))}
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    totals = Counter()
    for i, n in sizes.items():
        totals[sources[i]] += n
    weights = dict(zip(sorted(totals, key=lambda s: (s is None, s)), (3, 1, 2, 3)))
    targets, left, free = Counter(), 1.5 * sum(totals.values()), set(totals)
    while left > 1e-9:  # share by weight, cut at twice a source's size, share the rest again
        whole = sum(weights[s] for s in free)
        for s in free:
            targets[s] += left * weights[s] / whole
        left = 0
        for s in [s for s in free if targets[s] >= 2 * totals[s]]:
            left += targets[s] - 2 * totals[s]
            targets[s] = 2 * totals[s]
            free.discard(s)
    taken = Counter()
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.source_size == totals[sources[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(targets[sources[r.doc_id]])
        taken[sources[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) < 1 for s in totals)
    again = mixing.mix_sources(documents.repartition(5))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    copies = mixing.take_documents(documents, again)
    assert copies.columns == documents.columns and copies.count() >= len(texts) / 2
    assert mixing.mix_sources(no_documents).count() == 0


def test_lists_count_as_they_stood(spark):
    day = lambda n: datetime(2025, 1, n)
    captures = spark.createDataFrame(
        [(1, "https://a.b.example.com/x", day(1)), (2, "http://A.b.Example.com:80", day(3)), (3, "http://u@b.example.com./?q", day(5)),
         (4, "no url", day(3)), (5, None, day(3)), (6, "http://b.example.com", None), (7, "http://xb.example.com", day(3))],
        "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame(
        [("adult", "b.example.com", day(2), True), ("adult", "b.example.com", day(4), False), ("opt-out", "example.com", day(5), True),
         ("opt-out", "example.com", day(5), False), (None, "example.com", day(1), True)],
        "list string, domain string, at timestamp, listed boolean")
    got = {r.page_id: (r.lists, r.domain, r.blocked) for r in url_lists.match_lists(captures, entries).collect()}
    none = ([], None, False)
    assert got == {1: none, 2: (["adult"], "b.example.com", True), 3: (["opt-out"], "example.com", True), 4: none, 5: none, 6: none, 7: none}


def test_token_totals(spark, documents, no_documents, texts):
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    content = pieces.read_model(spark, path)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("test", pat_str=lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})
    sizes = [len(encoder.encode_ordinary(t or "")) for t in texts]
    rows = lengths.totals_by_limit(lengths.length_histogram(documents, content)).collect()
    assert [r.length for r in sorted(rows)] == sorted(set(sizes))
    for r in rows:
        assert r.documents == sizes.count(r.length) and r.fitting == sum(s <= r.length for s in sizes)
        assert r.truncated_total == sum(min(s, r.length) for s in sizes) and r.total == sum(sizes)
    assert lengths.totals_by_limit(lengths.length_histogram(no_documents, content)).count() == 0


def test_token_counts_of_very_long_runs():
    from tokenizers import Tokenizer

    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("test", pat_str=lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})
    other = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))  # the same vocabulary
    for text in ("a" + " " * 3000 + "b", "a" + "\n" * 3001 + "b", " \n" * 2000, " " * 2000 + "\t5 " + "　" * 1500 + " x", "\x1c" * 3000 + " a"):
        assert lengths.encoded_length(encoder, text) == len(other.encode(text, add_special_tokens=False).ids)
    assert lengths.encoded_length(encoder, " " * 5_000_000) == 5_000_000
    assert lengths.encoded_length(encoder, "\n" * 5_000_000) == 2_500_000
    assert lengths.encoded_length(encoder, "a" * 5_000_000) == 1_250_000


def test_pieces_equal_the_reference_encoder(spark, documents, no_documents, texts):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    content = pieces.read_model(spark, path)
    got = {r.doc_id: r for r in pieces.encode_documents(documents, content).collect()}
    assert {i: r.tokens for i, r in got.items()} == {i: encoder.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.restored and r.n_tokens == len(r.tokens) for r in got.values())
    assert spark_rows(pieces.encode_documents(no_documents, content)) == []


def test_blanks_at_the_end_keep_to_their_text(spark):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    own = ["ends with a blank ", "5 apples", "two  ", "東京 5", " ", "7"]
    codec = pieces.PieceCodec(pieces.read_model(spark, path))
    (ids, offsets), = codec.encode(pa.array(own))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == encoder.encode(own)


def test_unigram_models():
    def message(fields):  # a model file with few pieces, made up for the test
        out = b""
        for number, value in fields:
            if isinstance(value, bytes):
                out += bytes([number << 3 | 2, len(value)]) + value
            elif isinstance(value, float):
                import struct
                out += bytes([number << 3 | 5]) + struct.pack("<f", value)
            else:
                out += bytes([number << 3, value])
        return out

    known = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("▁ab", -1.0, 1), ("a", -4.0, 1), ("b", -4.0, 1), ("ba", -2.0, 1)]
    model = message([(1, message([(1, p.encode()), (2, s), (3, k)])) for p, s, k in known]
                    + [(2, message([(3, 1)])), (3, message([(4, 1)]))])
    (ids, offsets), = pieces.PieceCodec(model).encode(pa.array(["ab  baba", "aab"]))
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == encoder.encode(["ab  baba", "aab"])
