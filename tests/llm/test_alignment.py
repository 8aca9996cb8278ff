"""Token alignment against a plain walk over both tokenizers' bytes."""

import os
from collections import Counter
from itertools import accumulate

import pytest
from corpus_rows import documents, no_documents, texts
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadenza.llm import alignment
from cadenza.llm.queries import tokenizer_file

ODD = ["5 apples ", "two  blanks", " 　 wide  blanks", "ends\n", "\t", "x▁y z", "<|endoftext|> </s>", "😀 family 👨‍👩‍👧", "a\x00b", "İ ﬁ ½",
       " " * 70_000, "x" * 70_000, "it's 3's"]


@pytest.fixture(scope="module")
def files():
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [open(tokenizer_file(name), "rb").read() for name in names]


def walk(files, texts):
    """Each text's groups, each a list of first ids and a list of second ids."""
    first, second = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    own = alignment.byte_level_alphabet()
    names = {i: bytes(own.get(c, 0) for c in token) for token, i in first.get_vocab().items()}
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [names[i] for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            yield []
            continue
        ends = [list(accumulate(map(len, x))) for x in (a_bytes, b_bytes)]
        common, groups = set(ends[0]) & set(ends[1]), [([], [])]
        tokens = sorted([(e, 0, i, t) for i, (e, t) in enumerate(zip(ends[0], a))] + [(e, 1, i, t) for i, (e, t) in enumerate(zip(ends[1], b))])
        for at, (end, kind, _, token) in enumerate(tokens):
            groups[-1][kind].append(token)
            if end in common and (at + 1 == len(tokens) or tokens[at + 1][0] > end):
                groups.append(([], []))
        yield groups[:-1]


def test_a_task_aligns_with_one_thread(files):
    aligner, before = alignment._aligner(*files), len(os.listdir("/proc/self/task"))
    aligner.words([f" word{i}" for i in range(3000)])
    assert len(os.listdir("/proc/self/task")) == before


def test_groups_and_links(spark, documents, texts, files):
    texts = [*texts, *ODD]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    want = list(walk(files, [t or "" for t in texts]))
    aligned = alignment.align_tokens(table, *files)
    got = {r.doc_id: r for r in aligned.collect()}
    for i, groups in enumerate(want):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (got[i].n_first, got[i].n_second, got[i].n_groups, got[i].groups) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), text), texts[i]
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in want]
    counts, best = Counter(x for own in links for x in own), {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    scored = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.score_links(aligned).collect()}
    assert scored == {i: (len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own)) for i, own in enumerate(links)}


def test_words_are_forgotten_and_found_again(files, monkeypatch):
    import pyarrow as pa

    rows = pa.array(["one two three", "four one", None, "two"])
    aligner = alignment.Aligner(*files)
    before = [groups for _, _, own, _, _ in aligner.texts(rows) for groups in own]
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 0)
    assert [groups for _, _, own, _, _ in aligner.texts(rows) for groups in own] == before


def test_words_in_use_are_not_aligned_again(files, monkeypatch):
    aligner, aligned = alignment.Aligner(*files), []
    align = aligner._align
    monkeypatch.setattr(aligner, "_align", lambda words: (aligned.extend(words), align(words)))
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 5)
    for other in (" one", " two", " three"):
        aligner.words([" the", other])
    assert aligned == [" the", " one", " two", " three"]
    assert set(aligner.known) == {" the", " three"}


def test_no_documents(no_documents, files):
    assert alignment.score_links(alignment.align_tokens(no_documents, *files)).count() == 0
