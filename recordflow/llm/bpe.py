"""Byte-pair encoding with chunk reuse.

Texts are cut where a rolling hash of the last ``WINDOW`` bytes hits a pattern, so copied
passages give the same chunks wherever they stand. A task encodes each distinct chunk
once and keeps the result in a memo of bounded size. A cut may fall inside a word, so
every join is repaired: the text between the last word start of the left chunk and the
first one of the right chunk, where the token ends of both agree with the words, is
encoded again. The result is exactly the encoding of the whole text.

Texts are independent, so the work needs no shuffle and a lost task is simply redone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import packed, table

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 16
#: Chunks end where the low bits of the hash are zero: about every 2048 bytes.
MASK = np.uint32(0x7FF)
#: Bytes of chunk text that a task remembers before it starts its memo anew.
MEMO_BYTES = 64 << 20
#: Texts are handed back to Spark after about this many bytes.
OUTPUT_BYTES = 4 << 20

#: How byte-level vocabularies of this kind split a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank after a visible ASCII character always starts a word.
WORD_START = re.compile(rb"[!-~](?=[ \n])")

_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> np.ndarray:
    """Content-defined places to cut UTF-8 bytes, never inside a character."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= WINDOW:
        return np.empty(0, np.int64)
    h, span, factor = _GEAR[raw], 1, 0x9E3779B1
    while span < WINDOW:  # the hash of 2 * span bytes from the hashes of its halves
        h = h[:-span] * np.uint32(factor) + h[span:]
        span, factor = 2 * span, factor * factor % (1 << 32)
    at = np.flatnonzero(((h >> np.uint32(7)) & MASK) == 0) + WINDOW
    at = at[at < len(raw)]
    return at[(raw[at] & 0xC0) != 0x80]


class ChunkedEncoder:
    """Encodes and decodes texts with one byte-level vocabulary, reusing the chunks it has seen."""

    def __init__(self, vocabulary: str, memo_bytes: int = MEMO_BYTES):
        import tiktoken

        stored = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.pieces = self._token_bytes(stored["model"]["vocab"] | self.special)
        self.sizes = np.array([len(p) for p in self.pieces], np.int64)
        special = set(self.special.values())
        ranks = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.memo: dict[bytes, np.ndarray] = {}
        self.held, self.memo_bytes = 0, memo_bytes

    def _token_bytes(self, vocabulary: dict[str, int]) -> list[bytes]:
        """The bytes of each token. Byte-level vocabularies write a byte as a printable character:
        itself where it is printable, else the next free character from 256 on."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {chr(b): b for b in printable}
        letter |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            pieces[i] = bytes(letter[c] for c in token)
        return pieces

    def _encode(self, data: bytes) -> np.ndarray:
        return self.bpe.encode_to_numpy(data.decode(), allowed_special="all").astype(np.int32)

    def _chunk(self, data: bytes) -> np.ndarray:
        if data not in self.memo:
            if self.held > self.memo_bytes:
                self.memo, self.held = {}, 0
            self.memo[data] = self._encode(data)
            self.held += len(data)
        return self.memo[data]

    def _cuts(self, data: bytes) -> list[int]:
        at = cut_points(data)
        for token in map(str.encode, self.special):  # an added token is matched whole, so no cut may split one
            begin = data.find(token)
            while begin >= 0:
                at = at[(at <= begin) | (at >= begin + len(token))]
                begin = data.find(token, begin + len(token))
        kept = [0]
        for cut in at.tolist():  # every chunk holds a word start, so that a join never grows beyond its two chunks
            if WORD_START.search(data, kept[-1], cut):
                kept.append(cut)
        return [*kept, len(data)]

    def _split(self, ids: np.ndarray, at: int) -> int:
        """How many tokens the first ``at`` bytes of the text of ``ids`` hold; a token ends there, as a word does."""
        ends = np.cumsum(self.sizes[ids])
        k = int(np.searchsorted(ends, at, "right"))
        if at and (not k or ends[k - 1] != at):
            raise ValueError("chunk encodings disagree at a word start")
        return k

    def encode(self, text: str) -> np.ndarray:
        """The token ids of the whole text."""
        data = text.encode()
        cuts = self._cuts(data)
        done, left, left_ids = [], b"", np.empty(0, np.int32)
        for a, b in zip(cuts, cuts[1:]):
            right = data[a:b]
            right_ids = self._chunk(right) if right else np.empty(0, np.int32)
            if left:
                # From the last word start of the left chunk to the first one of the right chunk.
                begin = 0
                near = max(0, len(left) - 256)
                for m in list(WORD_START.finditer(left, near)) or WORD_START.finditer(left):
                    begin = m.start() + 1
                keep = self._split(left_ids, begin)
                first = WORD_START.search(right)
                end = first.start() + 1 if first else len(right)
                skip = self._split(right_ids, end)
                seam = left[begin:] + right[:end]
                seam_ids = self._encode(seam)
                done.append(left_ids[:keep])
                done.append(seam_ids)
                right, right_ids = right[end:], right_ids[skip:]
            left, left_ids = right, right_ids
        return np.concatenate([*done, left_ids])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``OUTPUT_BYTES`` of text."""
    begin = held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        held += size
        if held >= OUTPUT_BYTES:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and ``decoded``, the text they stand for.

    ``vocabulary`` is the JSON text of a byte-level tokenizer; it travels with the tasks.
    A null text is encoded as an empty one. ``docs`` needs a ``text`` column and may not
    have columns named ``ids`` or ``decoded``.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(vocabulary)
        for batch in batches:
            for a, b in _groups(batch.column("text")):
                part = batch.slice(a, b - a)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                text = pa.array([encoder.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, text], [*part.schema.names, "ids", "decoded"])

    return docs.mapInArrow(run, schema)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, read_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as training examples: their columns, then ``token_ids`` of the text, which replace a column of that name."""
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "token_ids"]
    return encode_documents(packed(docs), read_vocabulary()).select(*kept, F.col("ids").alias("token_ids"))
