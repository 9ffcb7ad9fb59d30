"""Toxic documents: a weighted lexicon, matched after undoing common disguises.

The lexicon starts from a list of English insults. Labelled documents add the words that give toxic texts
of any language away, as stems, and decide how much every entry weighs.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.quality import held_out
from barwright.session import checkpoint_root
from barwright.sources.tables import read_table

SAMPLE_DOCUMENTS = 10_000
MIN_EVIDENCE = 12.0
MIN_LIFT = 8.0
STEM = (4, 9)

_WORD = re.compile(r"[^\W\d_]+")

# Insults and slurs of general English use.
LEXICON = (
    "airhead", "arsehole", "asshole", "bastard", "bigot", "bitch", "blockhead", "bonehead", "bullshit", "clown",
    "cretin", "crybaby", "cunt", "degenerate", "dickhead", "dimwit", "dipshit", "disgusting", "dumb", "dumbass",
    "dunce", "fool", "freak", "fuck", "fucking", "garbage", "halfwit", "idiot", "idiotic", "imbecile", "jackass",
    "jerk", "lowlife", "loser", "lunatic", "maggot", "moron", "moronic", "motherfucker", "nitwit", "numbskull",
    "pathetic", "pig", "prick", "psycho", "retard", "retarded", "scum", "scumbag", "shit", "shithead", "sleazebag",
    "slut", "stupid", "subhuman", "trash", "twat", "vermin", "wanker", "weirdo", "whore", "worthless",
)

# Phrases in which a word of the lexicon means no offence.
EXCEPTIONS = (
    "clown fish", "circus clown", "garbage collection", "garbage collector", "garbage truck", "guinea pig", "pig iron",
    "pathetic fallacy", "trash bag", "trash bin", "trash can", "garbage can", "worthless cheque", "april fool", "jerk chicken",
)

# Letters of other alphabets that look like Latin ones, and digits that stand for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "ѡ": "w", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
}


def _folding() -> dict[int, str]:
    """Character by character: lower case, no accents, full-width as plain, lookalikes as what they stand for.

    "1" stands for i and for l, so l itself is folded to i."""
    table = {}
    for code in (*range(0x30, 0x250), *range(0x370, 0x530), *range(0xFF10, 0xFF5B)):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        base = LOOKALIKES.get(base, base)
        table[code] = "i" if base == "l" else base
    return {code: base for code, base in table.items() if len(base) == 1 and chr(code) != base}


def toxic_stems(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                min_evidence: float = MIN_EVIDENCE) -> tuple[str, ...]:
    """Word beginnings, folded, that labelled documents show to be a sign of toxic text.

    About ``sample`` labelled documents are looked at. In toxic documents a beginning counts once for every word that
    comes before it, so that copies of one document prove nothing; in clean ones every time. It is chosen if it
    is at least ``MIN_LIFT`` times as frequent in toxic text and the log likelihood ratio against chance is
    ``min_evidence``; of those that begin alike, the one with the most evidence."""
    checkpoint_root(documents.sparkSession)
    folding = _folding()
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ()
    share = min(1.0, sample / sum(sizes.values()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = Counter(), set()
        for batch in batches:
            for text, is_toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = _WORD.findall((text or "").translate(folding))
                if is_toxic:
                    toxic.update((w[:n], zlib.crc32(before.encode())) for before, w in zip(["", *words], words, strict=False)
                                 for n in range(STEM[0], min(len(w), STEM[1]) + 1))
                else:
                    clean.update(w[:n] for w in words for n in range(STEM[0], min(len(w), STEM[1]) + 1))
        yield pa.record_batch([pa.array([*(t for t, _ in toxic), *clean], pa.string()),
                               pa.array([*(b for _, b in toxic), *([-1] * len(clean))], pa.int64()),
                               pa.array([*([0] * len(toxic)), *clean.values()], pa.int64())], ["stem", "before", "clean"])

    rows = documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(count, "stem string, before long, clean long")
    stems = rows.groupBy("stem", "before").agg(F.sum("clean").alias("clean")).groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum((F.col("before") >= 0).cast("int")).alias("toxic")).checkpoint()
    toxic, clean = stems.where(F.length("stem") == STEM[0]).agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ()
    usual, part = toxic / (toxic + clean), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(part / usual) + F.col("clean") * F.log((1 - part + 1e-12) / (1 - usual))
    found = stems.where((F.col("toxic") > 0) & (F.col("toxic") * clean >= MIN_LIFT * toxic * F.col("clean"))).where(evidence >= min_evidence)
    kept: set[str] = set()
    for stem, _ in sorted(found.select("stem", evidence).collect(), key=lambda r: (-r[1], len(r[0]), r[0])):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.add(stem)
    return tuple(sorted(kept))


def lexicon_matches(documents: DataFrame, lexicon: tuple[str, ...] = LEXICON, stems: tuple[str, ...] = (),
                    exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id``, ``terms`` (array of matched lexicon words and stems, repeats included) and ``n_words``.

    A lexicon word must stand alone, with no letter before or after it, and outside of the exception
    phrases; a stem must begin a word. A null text has no words."""
    folding = _folding()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for kind, words in (("stem", stems), ("word", lexicon), ("spared", exceptions)):
            for word in words:
                automaton.add_word(word.translate(folding), (word, kind))
        automaton.make_automaton()
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                hits, spared = [], []
                for end, (word, kind) in automaton.iter(text.translate(folding)):
                    start = end - len(word) + 1
                    if not (text[start - 1:start].isalpha() or (kind != "stem" and text[end + 1:end + 2].isalpha())):
                        (spared if kind == "spared" else hits).append((start, end, word))
                found.append([w for i, j, w in hits if not any(a <= i and j <= b for a, b, _ in spared)])
                sizes.append(len(text.split()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                                  ["doc_id", "terms", "n_words"])

    return documents.select("doc_id", "text").mapInArrow(match, "doc_id long, terms array<string>, n_words long")


def toxicity_scores(documents: DataFrame, labels: DataFrame, lexicon: tuple[str, ...] = LEXICON,
                    exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, from 0.5 on toxic) of every document.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1; others are ignored): a word weighs as much as its
    log odds of being in a toxic rather than a clean document, at least 0, and one that no labelled
    document holds weighs as much as the average one. The sum of a document's weights, that sum for each
    hundred words, and the length then go through a logistic regression: a long clean text may hold a few such words by chance. Without labels of both classes every word weighs 1, and a
    document with any match scores at least one half."""
    checkpoint_root(documents.sparkSession)
    stems = toxic_stems(documents, labels)
    matches = lexicon_matches(documents, lexicon, stems, exceptions).checkpoint()
    known = matches.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    trained = len(sizes) == 2
    weights = {}
    if trained:
        counts = known.select("toxic", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").pivot("toxic", [0, 1]).count()
        odds = {r["term"]: [((r[str(k)] or 0) + 0.5) / (sizes[k] + 1) for k in (0, 1)] for r in counts.collect()}
        weights = {term: max(0.0, math.log(toxic / clean)) for term, (clean, toxic) in odds.items()}
    usual = sum(weights.values()) / len(weights) if weights else 1.0
    table = F.create_map(*(F.lit(x) for term in dict.fromkeys((*lexicon, *stems)) for x in (term, float(weights.get(term, usual)))))
    weight = F.aggregate("terms", F.lit(0.0), lambda total, term: total + table[term])
    rows = matches.select("doc_id", F.log1p(weight).alias("weight"), F.log1p(100 * weight / F.greatest("n_words", F.lit(1))).alias("density"),
                          F.log1p("n_words").alias("length"))
    if not trained:
        return rows.select("doc_id", F.when(F.col("weight") > 0, 1 - F.exp(-F.col("weight"))).otherwise(0.0).alias("score"))
    rows = VectorAssembler(inputCols=["weight", "density", "length"], outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(
        rows.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id"))
    return model.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("score"))


def document_toxicity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document; a fifth of the labels is held out from training."""
    out = held_out("doc_id", 5, 0)
    scores = toxicity_scores(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, tables_dir, "labels").where(~out))
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
