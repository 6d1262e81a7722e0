"""SentencePiece encoding and decoding by vectorised merge rounds.

A text is cut before each run of spaces, as no piece of the vocabulary holds a space
after another character. The distinct segments of a batch are merged together, in the
order in which the library merges, so ids are the same.

NULL texts count as empty. An empty text has no ids and decodes to an empty text. Each
row is handled on its own, so repeated rows and other columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import gather, slices
from ledgerwerk.llm.merges import PairTable, merge

SPACE = "▁"
#: Segments kept from one batch of rows to the next, by a task.
CACHED_SEGMENTS = 600_000


class PieceVocabulary:
    """Pieces, ranks and mergeable pairs of a BPE model file with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = {names[i]: i for i in range(size) if i not in special}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
            raise ValueError("a piece holds a space after another character")
        if missing := {c for p in ids for c in p} - ids.keys():
            raise ValueError(f"characters are no pieces of their own: {sorted(missing)[:5]}")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.char_ids = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.char_ids[ord(p)] = i
        scores = {-model.get_score(i) for i in ids.values()}
        rank = {s: k for k, s in enumerate(sorted(scores))}
        pairs = sorted(
            (ids[p[:k]] * size + ids[p[k:]], rank[-model.get_score(i)], i)
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.pairs = PairTable(size, *(np.array(x, np.int64) for x in zip(*pairs, strict=True)))
        text = [b"" if i in special else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            text[i] = bytes([b])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_offsets = np.concatenate(([0], np.cumsum([len(x) for x in text])))


class PieceEncoder:
    """Encodes batches of texts; keeps segments that it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode segments, each given without its first space, and keep them."""
        joined = "".join([f" {x}" for x in new])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = self.vocabulary.char_ids[np.where(points == 32, ord(SPACE), points)].astype(np.int64)
        symbols = np.where(symbols < 0, -1 - points.astype(np.int64), symbols)
        count = np.array([len(x) + 1 for x in new])
        offsets = np.concatenate(([0], np.cumsum(count)))
        merged, ends = merge(self.vocabulary.pairs, symbols, offsets)
        row, merged = self._with_bytes(np.repeat(np.arange(len(new)), np.diff(ends)), merged)
        sizes = np.bincount(row, minlength=len(new))
        self.slots.update(zip(new, range(len(self.offsets) - 1, len(self.offsets) - 1 + len(new)), strict=True))
        self.ids = np.concatenate((self.ids, merged.astype(np.int32)))
        self.offsets = np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(sizes)))

    def _with_bytes(self, row: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary, -1 - code point, as ids of their bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return row, symbols
        texts = [chr(-1 - x).encode() for x in symbols[unknown].tolist()]
        size = np.ones(len(symbols), np.int64)
        size[unknown] = [len(x) for x in texts]
        out = np.repeat(symbols, size)
        out[np.repeat(symbols < 0, size)] = self.vocabulary.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        return np.repeat(row, size), out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of each text's."""
        segments: list[str] = []
        counts = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                own = []
            elif "  " in text or text[0] == " " or text[-1] == " ":
                own = [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
            else:
                own = text.split(" ")
            segments += own
            counts.append(len(own))
        if len(self.slots) > CACHED_SEGMENTS:
            self.forget()
        chosen = np.fromiter(map(self.slots.get, segments, repeat(-1)), np.int64, len(segments))
        if len(new := np.flatnonzero(chosen < 0)):
            unmet = [segments[i] for i in new]
            self.learn(list(dict.fromkeys(unmet)))
            chosen[new] = np.fromiter(map(self.slots.__getitem__, unmet), np.int64, len(unmet))
        at, ends = gather(self.offsets, chosen)
        return self.ids[at], ends[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]


def decode(vocabulary: PieceVocabulary, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts of ids. The first piece of a text loses the space set before texts."""
    at, ends = gather(vocabulary.text_offsets, ids.astype(np.int64))
    data, bounds = vocabulary.text[at], ends[offsets]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    filled = filled[data[filled] == 32]
    keep = np.ones(len(data), bool)
    keep[filled] = False
    bounds = bounds - np.searchsorted(filled, bounds)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[keep]))


def round_trip(spark: SparkSession, text: Column, model_path: str) -> Column:
    """A struct of each text's ids and of the text that they decode to. The driver reads
    the model file; tasks get its tables, of a size that the vocabulary fixes."""
    shared = spark.sparkContext.broadcast(PieceVocabulary(model_path))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            parts = []
            for part in slices(batch):
                ids, offsets = encoder.encode(part.to_pylist())
                listed = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                parts.append(pa.StructArray.from_arrays([listed, decode(shared.value, ids, offsets).cast(pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return coded(text)


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    coded = docs.select("doc_id", round_trip(docs.sparkSession, F.col("text"), model_path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
    )
