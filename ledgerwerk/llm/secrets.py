"""Secrets in texts: stated patterns, and strings that read as random.

Two character Markov models, one of random strings and one of ordinary identifiers, are
compared by log-likelihood ratio. Their labelled samples come from the corpus: values
that the patterns find are random, other words ordinary. A word of 16 or more characters
that looks random and that no pattern covers adds a span of kind ``random``.

NULL texts count as empty and have no spans. Rows are scanned on their own, so repeated
rows and other columns don't matter. Without labelled samples, as in an empty table, the
models tell nothing apart and only patterns find spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]++", 0, 16),
    "hex": (r"[0-9a-f]++", 0, 32),
}
#: The same spans, for patterns of one character class, found without visiting shorter runs.
LONG_RUNS = {"hex": r"[0-9a-f]{32,}+", "access": r"AKIA[A-Z0-9]{12,}+"}
#: Words that the models judge: no letter or digit of any script beside them.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])(?=[+/_=0-9-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+(?![\p{L}\p{N}])"
#: Documents whose words train the models: so many with a pattern's span, and so many of all.
SAMPLE_DOCUMENTS = 2000
#: Log-likelihood ratio, in nats, from which a word counts as random, and per character.
LEAST_RATIO, LEAST_RATE = 12.0, 0.8
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Spans of a text that are gathered in one list at most, before lists are joined.
LISTED = 256

_CLASSES = "abcdefghijklmnopqrstuvwxyz0_"  # digits are one class, other signs another
_FROM, _TO = "123456789+/=-.", "000000000_____"


def find(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches that don't overlap: an array of kind, start, end (code points,
    end exclusive) and value. Values under ``least`` characters are dropped."""
    matches, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        found, full = F.char_length(x["value"]) >= least, F.size(s["last"]) >= LISTED
        return F.struct(
            end.alias("at"),
            F.when(found & full, F.array_append(s["lists"], s["last"])).otherwise(s["lists"]).alias("lists"),
            F.when(found & full, F.array(span)).when(found, F.array_append(s["last"], span)).otherwise(s["last"]).alias("last"),
        )

    # Appending copies a list, so spans are gathered in short lists.
    spans = F.aggregate(
        F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("lists"), F.array().cast(SPANS).alias("last")),
        step,
        lambda s: F.flatten(F.array_append(s["lists"], s["last"])),
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """The spans of all stated patterns, kind by kind."""
    return F.concat(*(find(text, kind, LONG_RUNS.get(kind, p), group, least) for kind, (p, group, least) in PATTERNS.items()))


def _transitions(word: Column) -> Column:
    """Indexes of a word's character pairs in the table of the models."""
    pairs = F.regexp_extract_all(F.translate(F.lower(word), _FROM, _TO), F.lit("(?=(..))"), F.lit(1))
    code = lambda char: F.instr(F.lit(_CLASSES), char) - 1
    return F.transform(pairs, lambda p: code(F.left(p, F.lit(1))) * len(_CLASSES) + code(F.right(p, F.lit(1))))


def fit_ratios(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratios of character pairs, random over ordinary, with add-one
    smoothing. Up to ``sample`` documents in which the patterns find something are taken,
    and as many of all, those whose ids hash lowest; the driver gets one count per model
    and pair."""
    lowest = lambda rows: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = lowest(docs.where(F.size(pattern_spans(F.col("text"))) > 0)).union(lowest(docs))
    texts = docs.join(F.broadcast(picked.distinct()), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"))
    random = texts.select(F.explode(pattern_spans(F.col("text"))["value"]).alias("word"), F.lit(1).alias("random"))
    rest = F.regexp_replace("text", "|".join(p for p, _, _ in PATTERNS.values()), " ")
    ordinary = texts.select(F.explode(F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{6,}+"), F.lit(0))).alias("word"), F.lit(0).alias("random"))
    words = random.union(ordinary).where(F.char_length("word") >= 6)
    counts = words.select("random", F.explode(_transitions(F.col("word"))).alias("pair")).groupBy("random", "pair").count().collect()
    size = len(_CLASSES)
    seen = {(r["random"], r["pair"]): r["count"] for r in counts}
    total = {(m, a): sum(seen.get((m, a * size + b), 0) for b in range(size)) for m in (0, 1) for a in range(size)}
    rate = lambda m, a, b: (seen.get((m, a * size + b), 0) + 1) / (total[m, a] + size)
    if not any(total[1, a] for a in range(size)):
        return [0.0] * size * size
    return [math.log(rate(1, a, b) / rate(0, a, b)) for a in range(size) for b in range(size)]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of words that read as random strings."""
    table = F.expr("array(" + ",".join(f"{x!r}D" for x in ratios) + ")")
    ratio = lambda word: F.aggregate(_transitions(word), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    likely = lambda s: ratio(s["value"]) >= F.greatest(F.lit(LEAST_RATIO), F.char_length(s["value"]) * LEAST_RATE)
    return F.filter(find(text, "random", CANDIDATE), likely)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``base`` (spans of the patterns) and ``added`` (random
    strings that no pattern's span overlaps)."""
    ratios = fit_ratios(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", pattern_spans(text).alias("base"), random_spans(text, ratios).alias("added"))
    overlaps = lambda a: F.exists("base", lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"]))
    return found.withColumn("added", F.filter("added", lambda a: ~overlaps(a)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the patterns' spans, their digest, and all spans, by start."""
    order = F.lit(",".join([*PATTERNS, "random"]))
    listed = lambda spans: F.array_join(
        F.transform(
            F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.find_in_set(s["kind"], order).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))),
            lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
        ),
        ",",
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
