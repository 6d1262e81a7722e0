"""Token counts of a byte-level BPE vocabulary by whole tokens.

When the vocabulary loads, each of its strings is merged alone; those that give one token
are proven whole. A text is cut into pre-tokens; whole ones count as one, and only
the rest are merged. Added tokens inside a text
count as one each, as the library treats them by default.

NULL and empty texts have no tokens. Rows are counted on their own, so repeated rows and
other columns don't matter.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.flat import slices
from ledgerwerk.llm.merges import PairTable, merge

#: The published split pattern of byte-level BPE, with white space named by its property.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Chunks kept from one batch of rows to the next, by a task.
CACHED_CHUNKS = 600_000


def byte_letters() -> list[str]:
    """The letters that byte-level vocabularies write bytes as: printable ones as
    themselves, the others as the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteVocabulary:
    """Merges, added tokens and proven whole tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split, model = parts["pre_tokenizer"], parts["model"]
        if parts["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or model["ignore_merges"]:
            raise ValueError("only plain byte-level tokenizers are counted by whole tokens")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.added = [t["content"] for t in parts["added_tokens"]]
        ids, letters = model["vocab"], byte_letters()
        self.byte_ids = np.array([ids[x] for x in letters], np.int64)
        size = max(ids.values()) + 1
        pairs = {ids[a] * size + ids[b]: (rank, ids[a + b]) for rank, (a, b) in reversed([*enumerate(model["merges"])])}
        keys = np.array(sorted(pairs), np.int64)
        ranks, merged = np.array([pairs[k] for k in keys.tolist()], np.int64).T
        self.pairs = PairTable(size, keys, ranks, merged)
        code = {x: b for b, x in enumerate(letters)}
        strings = [bytes(code[x] for x in token) for token in ids if set(token) <= code.keys()]
        self.whole = {s.decode(): 1 for s, n in zip(strings, self.merged_sizes(strings), strict=True) if n == 1 and _readable(s)}

    def merged_sizes(self, pre_tokens: list[bytes]) -> np.ndarray:
        """The number of tokens that merging leaves of each pre-token."""
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in pre_tokens], dtype=np.int64)))
        return np.diff(merge(self.pairs, self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)], offsets)[1])


def _readable(string: bytes) -> bool:
    try:
        return bool(string.decode())
    except UnicodeDecodeError:
        return False


class TokenCounter:
    """Counts the tokens of batches of texts; keeps chunks that it has met."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary, self.whole = vocabulary, vocabulary.whole
        added = sorted(vocabulary.added, key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.find = regex.compile(PRE_TOKEN).findall
        self.wide = re.compile(r" (?:\s|$)").search
        self.cut = regex.compile(r" (?=\P{White_Space})").split
        self.counts: dict[str | tuple[str], int] = {}

    def _merge(self, pre_tokens: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]

    def chunks(self, text: str) -> list[str | tuple[str]]:
        """The text cut at each space before other than white space, as no pre-token
        crosses one. The first chunk, which has no space before it, comes as a tuple."""
        if not text:
            return []
        found: list = text.split(" ") if not self.wide(text) else self.cut(text)
        found[0] = (found[0],)
        return found

    def learn(self, new: list[str | tuple[str]]) -> None:
        """Count the tokens of chunks: whole pre-tokens directly, the rest merged."""
        found: list[str] = []
        ends = [0]
        for chunk in new:
            found += self.find(" " + chunk if isinstance(chunk, str) else chunk[0])
            ends.append(len(found))
        sizes = np.fromiter(map(self.whole.get, found, repeat(0)), np.int64, len(found))
        rest = np.flatnonzero(sizes == 0)
        if len(rest):
            sizes[rest] = self.vocabulary.merged_sizes([found[i].encode() for i in rest])
        total = np.concatenate(([0], np.cumsum(sizes)))[ends]
        self.counts.update(zip(new, np.diff(total).tolist(), strict=True))

    def count(self, texts: list[str]) -> np.ndarray:
        found: list[str | tuple[str]] = []
        ends, extra = [0], []
        for text in texts:
            parts = self.added.split(text) if self.added and self.added.search(text) else [text]
            for part in parts:
                found += self.chunks(part)
            ends.append(len(found))
            extra.append(len(parts) - 1)
        if len(self.counts) > CACHED_CHUNKS:
            self.counts = {}
        sizes = np.fromiter(map(self.counts.get, found, repeat(-1)), np.int64, len(found))
        if len(rest := np.flatnonzero(sizes < 0)):
            unmet = [found[i] for i in rest]
            self.learn(list(dict.fromkeys(unmet)))
            sizes[rest] = np.fromiter(map(self.counts.__getitem__, unmet), np.int64, len(unmet))
        return np.diff(np.concatenate(([0], np.cumsum(sizes)))[ends]) + np.array(extra, np.int64)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text. The driver reads the tokenizer file and
    ships its tables, of a size that the vocabulary fixes, to the tasks."""
    shared = spark.sparkContext.broadcast(ByteVocabulary(tokenizer_path))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.count(x.to_pylist()) for x in slices(batch))]))

    return counted(text)


def document_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than ``limit``."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(docs.sparkSession, F.col("text"), tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
