"""SentencePiece encoding and decoding on the tokenizers library.

The model file's vocabulary, scores, byte pieces and normaliser settings are read from its
protobuf message and rebuilt as a ``tokenizers`` tokenizer. Where no piece crosses from a word
into the next blank, words are encoded independently: a batch then encodes each distinct word
once. Decoding joins the pieces' bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from cadenza.llm.text import byte_slices

MARK = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Kinds of models in a model file.
UNIGRAM, BPE = 1, 2
#: Texts that are handled at once; decoding takes about 25 bytes of memory for each of them.
SLICE_BYTES = 2 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        elif key & 7 == 2:
            size = number()
            yield key >> 3, message[at:at + size]
            at += size
        else:
            size = 4 if key & 7 == 5 else 8
            yield key >> 3, struct.unpack("<f" if size == 4 else "<d", message[at:at + size])[0]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says, with its format's defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_blanks: bool = True

    @classmethod
    def parse(cls, message: bytes) -> PieceModel:
        out = cls()
        for number, value in _fields(message):
            if number == 1:
                piece = {1: b"", 2: 0.0, 3: NORMAL} | dict(_fields(value))
                out.pieces.append((piece[1].decode(), piece[2], piece[3]))
            elif number == 2:
                trainer = dict(_fields(value))
                out.kind, out.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                out.charsmap, out.dummy_prefix = rules.get(2, b""), bool(rules.get(3, 1))
                out.trim_blanks = bool(rules.get(4, 1))
        return out


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The model as a tokenizer of the ``tokenizers`` library, for normalised texts with their prefix."""
    vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        # A merge for each way to split a piece into two; better scores go first.
        known = {p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
        merges = [(-score, vocabulary[piece[:i]], vocabulary[piece[i:]], piece[:i], piece[i:])
                  for piece, score, kind in model.pieces if kind == NORMAL
                  for i in range(1, len(piece)) if piece[:i] in known and piece[i:] in known]
        core = models.BPE(vocabulary, [m[3:] for m in sorted(merges)], unk_token=model.pieces[unknown][0],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"neither a unigram nor a BPE model: kind {model.kind}")
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Replace(" ", MARK)
    own = [AddedToken(p, normalized=True) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


def build_normaliser(model: PieceModel) -> normalizers.Normalizer | None:
    """What the model does to whole texts before blanks become marks; null if nothing."""
    rules = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_blanks:
        rules += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    return normalizers.Sequence(rules) if rules else None


class PieceCodec:
    """Encodes and decodes columns of texts with a SentencePiece model."""

    def __init__(self, message: bytes):
        self.model = PieceModel.parse(message)
        self.tokenizer = build_tokenizer(self.model)
        #: Whether a text can be cut before each run of blanks without changing its pieces.
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece, _, _ in self.model.pieces)
        self.normaliser = build_normaliser(self.model)
        raw = [bytes([int(p[3:-1], 16)]) if kind == BYTE else b" \xe2\x81\x87 " if kind == UNKNOWN
               else b"" if kind == CONTROL else p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces]
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.size = np.array([len(r) for r in raw])
        self.start = np.cumsum(self.size) - self.size

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Piece ids of neighbouring texts, and the offsets of the texts in them."""
        if self.normaliser:
            texts = pa.array([self.normaliser.normalize_str(t or "") for t in texts.to_pylist()], pa.large_string())
        # The format writes blanks as the mark, so a text's own marks count as blanks.
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
        if self.model.dummy_prefix:
            none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
            texts = pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(none, texts, blank))
        for _, data, offsets in byte_slices(texts, SLICE_BYTES):
            first = np.zeros(len(data), bool)
            if self.by_word:
                first = data == 32
                first[1:] &= data[:-1] != 32
            edge = offsets[:-1][np.diff(offsets) > 0]
            first[edge] = True
            starts = np.flatnonzero(first)
            bounds = np.append(starts, len(data)).astype(np.int32)
            words = pa.Array.from_buffers(pa.utf8(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
            coded = words.dictionary_encode()
            ids, sizes = self._encode_words(coded.dictionary)
            which = coded.indices.to_numpy()
            at = np.append(0, np.cumsum(sizes[which])) if len(which) else np.zeros(1, np.int64)
            yield _ragged(ids, (np.cumsum(sizes) - sizes)[which], sizes[which]), at[np.searchsorted(starts, offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of some words in a row, and the number of pieces of each word."""
        words = words.to_pylist()
        # No piece crosses from a letter into the next blank and none loses a byte, so many words
        # can go as one text; the pieces' lengths then tell the words apart. Only blanks after
        # blanks and letters after letters could join, so such a word begins a new text.
        step = 30 if self.by_word and self.model.byte_fallback else 1
        cuts = [i for i, word in enumerate(words)
                if i % step == 0 or word[0] != " " or words[i - 1][-1] == " "]
        texts = ["".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        if step == 1:
            return ids, np.array([len(own) for own in found], np.int64)
        ends = np.cumsum([len(w.encode()) for w in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self.size[ids]), ends) + 1, prepend=0)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that some pieces spell; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.size[ids]
        data = _ragged(self.bytes, self.start[ids], sizes).tobytes()
        ends = np.append(0, np.cumsum(sizes))[offsets]
        texts = [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]
        return [t.removeprefix(" ") for t in texts] if self.model.dummy_prefix else texts


def _ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the slices of ``values`` that begin at ``starts``."""
    total = int(sizes.sum())
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[np.arange(total) + shift]


def _encoded(batches: Iterator[pa.RecordBatch], message) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(message.value)
    for batch in batches:
        row = 0
        for ids, offsets in codec.encode(batch.column("text")):
            n = len(offsets) - 1
            texts = batch.column("text").slice(row, n)
            same = pc.equal(pa.array(codec.decode(ids, offsets), pa.large_string()), texts.cast(pa.large_string()).fill_null(""))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, n), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)), same],
                ["doc_id", "n_tokens", "tokens", "restored"])
            row += n


def read_model(spark, path: str) -> bytes:
    """A model file's bytes, read through Spark, so that any of its stores will do."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """The piece ids of every text under a SentencePiece model.

    ``documents`` has doc_id and text; other columns are ignored. Returns doc_id, n_tokens,
    tokens (array of piece ids, without begin and end marks) and restored: whether decoding
    gives back the text exactly. A null counts as an empty text, which has no tokens.
    """
    message = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _encoded(batches, message), "doc_id long, n_tokens long, tokens array<int>, restored boolean")
