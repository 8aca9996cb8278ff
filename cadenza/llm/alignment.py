"""Where two tokenizers cut the same texts: groups of tokens that cover the same bytes.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library, the second a SentencePiece
model, which sets a blank before each text; so both see that blank. No token of either goes on from
a word into the next blank, so texts are cut there and each distinct word is aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadenza.llm.text import byte_slices

MARK = "▁"
#: Text handled at once, and text of the words that a worker remembers, in bytes.
SLICE_BYTES, KNOWN_BYTES = 3 << 18, 1 << 20
SLICE_ROWS = 1000


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it prints,
    else the next free character from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printing)]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing a token: before a blank that follows no white space
    and does not end its text. Each text that is not empty starts a word too."""
    last, before = np.roll(data, 1), np.roll(data, 2)
    # These bytes come second to last in all white space beyond ASCII (and in some letters).
    wide = (last >= 128) & np.isin(before, [0xC2, 0x9A, 0x80, 0x81])
    starts = (data == 32) & (last > 32) & ~wide
    filled = np.diff(offsets) > 0
    starts[offsets[1:][filled] - 1] = False
    starts[offsets[:-1][filled]] = True
    return np.flatnonzero(starts)


def joined(values: pa.Array, which: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Some of the binary ``values`` in a row, and where each starts (and the last one ends)."""
    taken = values.take(pa.array(which))
    return np.frombuffer(taken.buffers()[1], np.int64)[:len(which) + 1], (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes()


class Aligner:
    """Aligns words, and remembers those it has seen."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level.decode())
        self.first.encode_special_tokens = True
        own = byte_level_alphabet()
        first = {i: bytes(own.get(c, 0) for c in token) for token, i in self.first.get_vocab(False).items()}
        self.second = second = SentencePieceProcessor(model_proto=pieces)
        names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        #: The bytes that each token of either kind stands for.
        self.bytes = (pa.array([first.get(i, b"") for i in range(max(first) + 1)], pa.large_binary()),
                      pa.array([bytes([int(name[3:-1], 16)]) if second.is_byte(i) else name.replace(MARK, " ").encode()
                                for i, name in enumerate(names)], pa.large_binary()))
        #: Each id as it stands within a group, at the end of its first half, and at its end.
        self.names = pa.array([f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"], pa.large_binary())
        #: Whether no piece goes on from a word into a blank.
        self.by_word = not any(MARK in name.lstrip(MARK) for name in names)
        self.known: dict[str, tuple] = {}
        self.held = 0

    def _align(self, words: list[str]) -> None:
        """Remember of each word: tokens of each kind, groups, 0 (1 for a word that some tokens do not
        spell), the groups as text, each with its end mark, and the links as bytes."""
        # The second tokenizer sets the first blank itself.
        coded = ([found.ids for found in self.first.encode_batch_fast(words, add_special_tokens=False)],
                 self.second.encode([w[1:] for w in words], num_threads=1))
        data, right, kinds = [w.encode() for w in words], np.ones(len(words), bool), []
        for found, own in zip(coded, self.bytes):
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int64, counts.sum())
            ends, spelt = joined(own, ids)
            cuts = ends[np.append(0, np.cumsum(counts))].tolist()
            right &= [spelt[a:b] == word for word, a, b in zip(data, cuts, cuts[1:])]
            kinds.append((ids, counts, np.diff(ends)))
        # Words that both kinds spell have the same bytes before each token, so its end is a sum of sizes.
        (a, n_a, a_ends), (b, n_b, b_ends) = [
            (ids[kept], counts[right], np.cumsum(sizes[kept])) for ids, counts, sizes in kinds for kept in [np.repeat(right, counts)]]
        a_cuts, b_cuts = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        groups = np.concatenate([np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts])
        names = np.concatenate([3 * a + a_cuts, 3 * b + 2 * b_cuts])
        ends, text = joined(self.names, names[np.argsort(2 * groups + (np.arange(len(names)) >= len(a)), kind="stable")])
        links = np.stack([a[a_cuts], b[b_cuts]], axis=1).astype(np.int32).tobytes()
        cuts = ends[np.append(0, np.cumsum(n_a + n_b))].tolist()
        link = np.append(0, np.cumsum(a_cuts))[np.append(0, np.cumsum(n_a))].tolist()
        self.known |= {word: (0, 0, 0, 1, b"", b"") for word, fits in zip(words, right) if not fits}
        fitting = [w for w, fits in zip(words, right) if fits]
        for i, (word, x, y) in enumerate(zip(fitting, n_a.tolist(), n_b.tolist())):
            first, last = link[i], link[i + 1]
            self.known[word] = x, y, last - first, 0, text[cuts[i]:cuts[i + 1]], links[8 * first:8 * last]

    def words(self, words: list[str]) -> list[tuple]:
        """What :meth:`_align` says of each word."""
        if self.held > KNOWN_BYTES:
            # Common words are in these texts too.
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.held = sum(map(len, self.known))
        new = [w for w in words if w not in self.known]
        for i in range(0, len(new), 5000):
            self._align(new[i:i + 5000])
        self.held += sum(map(len, new))
        return [self.known[w] for w in words]

    def texts(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, list[str], np.ndarray, np.ndarray]]:
        """Per row range: each text's numbers of tokens and groups, its groups as text, and the
        links of all texts with each text's offset in them."""
        none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(none, texts, blank))
        for rows, data, offsets in byte_slices(texts, SLICE_BYTES):
            starts = word_starts(data, offsets) if self.by_word else np.unique(offsets[:-1][np.diff(offsets) > 0])
            bounds = pa.array(np.append(starts, len(data)), pa.int64())
            cut = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, bounds.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))])
            coded = cut.dictionary_encode()
            found, which = self.words(coded.dictionary.to_pylist()), coded.indices.to_numpy()
            sizes = np.array([w[:4] for w in found], np.int64).reshape(-1, 4)[which]
            first = np.searchsorted(starts, offsets)
            totals = np.diff(np.vstack([np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0)])[first], axis=0)
            # One word that a tokenizer changes leaves its whole text without tokens.
            totals[totals[:, 3] > 0] = 0
            kept = totals[:, 2] > 0
            which = which[np.repeat(kept, np.diff(first))]
            ends, text = joined(pa.array([w[4] for w in found], pa.large_binary()), which)
            cuts = ends[np.append(0, np.cumsum(np.diff(first) * kept))].tolist()
            groups = [text[a:b - 1].decode() if b > a else "" for a, b in zip(cuts, cuts[1:])]
            _, links = joined(pa.array([w[5] for w in found], pa.large_binary()), which)
            yield rows, totals, groups, np.frombuffer(links, np.int32).reshape(-1, 2), np.append(0, np.cumsum(totals[:, 2]))


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    # A task has one core; threads for all cores of the machine only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, pieces)  # kept for the worker's next tasks


def _aligned(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(*files.value)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            for rows, totals, groups, links, offsets in aligner.texts(part.column("text")):
                pairs = pa.StructArray.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["first", "second"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id")[rows], *(pa.array(totals[:, i]) for i in range(3)), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs)],
                    ["doc_id", "n_first", "n_second", "n_groups", "groups", "links"])
    aligner.known, aligner.held = {}, 0  # the worker has other things to do next


def align_tokens(documents: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """The tokens of every text under two tokenizers, in groups that cover the same bytes.

    ``documents`` has doc_id and text; other columns are ignored. ``byte_level`` is the content of a
    tokenizer's JSON file, ``pieces`` that of a SentencePiece model. Texts are encoded without special
    tokens; their names within a text are plain text. Returns doc_id, n_first and n_second (tokens),
    n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids of both kinds, group by group) and links (the
    first and second token that end each group). A null or empty text has no tokens, nor has one
    that a tokenizer does not spell exactly as the text with a blank before it.
    """
    files = documents.sparkSession.sparkContext.broadcast((byte_level, pieces))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _aligned(batches, files),
        "doc_id long, n_first long, n_second long, n_groups long, groups string, links array<struct<first: int, second: int>>")


def _scored(batches: Iterator[pa.RecordBatch], counts) -> Iterator[pa.RecordBatch]:
    pairs, times, best = counts.value
    for whole in batches:
        for at in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(at, SLICE_ROWS)
            links = batch.column("links")
            ends, flat = np.append(0, np.cumsum(links.value_lengths().to_numpy())), links.flatten()
            second = flat.field("second").to_numpy()
            own = times[np.searchsorted(pairs, flat.field("first").to_numpy().astype(np.int64) << 32 | second)]
            total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends]))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "links"}
            yield pa.RecordBatch.from_pydict(
                columns | {"n_links": pa.array(np.diff(ends)), "n_best": total(own == best[second]), "count_sum": total(own)})


def score_links(aligned: DataFrame) -> DataFrame:
    """How usual each text's links are in the whole corpus.

    ``aligned`` has links, as :func:`align_tokens` returns them, and is read twice, so save it
    before. In place of links it gets n_links, count_sum (how often the corpus has each of the
    links, summed over them) and n_best (links whose first token is the one most often linked with
    their second, or one of several). Of two linked tokens, one ends in the other. So
    there are at most as many different links as both vocabularies have bytes, some 500,000, however
    large the corpus; their counts go to all tasks.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.first", "link.second").count().toArrow()
    first, second, times = (counts.column(i).to_numpy().astype(np.int64) for i in range(3))
    order = np.argsort(first << 32 | second)
    best = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(best, second, times)
    shared = aligned.sparkSession.sparkContext.broadcast(((first << 32 | second)[order], times[order], best))
    kept = [f for f in aligned.schema if f.name != "links"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(lambda batches: _scored(batches, shared), f"{schema}, n_links long, n_best long, count_sum long")
