"""Toxicity of texts, from a weighted lexicon that is matched in one pass.

Texts and lexicon are folded alike: look-alike letters of other scripts, accents
and digits or signs that stand for letters become plain letters.  The lexicon is
learnt from labelled texts as word beginnings that toxic texts favour, so it
covers every language of the sample and inflected forms.  An Aho-Corasick
automaton finds all entries at once; matches inside an exception phrase do not
count.  The weights found, relative to the length of the text, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.sources.tables import read_table

SAMPLE_ROWS = 20_000      # labelled texts that the lexicon is learnt from, at most
LEXICON_ENTRIES = 2_000   # entries kept, at most
LEAST_EVIDENCE = 12.0     # log-likelihood ratio statistic an entry must reach
STEM_LENGTHS = range(4, 13)
THRESHOLD = 0.5
# Harmless phrases that contain words used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown")

# Letters of other scripts, digits and signs that are used in place of Latin letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ß": "ss", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
    "$": "s", "l": "i", "|": "i",
}
_SIGN_INSIDE = re.compile(r"(?<=[^\W_])!(?=[^\W_])")


class _Folding(dict):
    """Character table for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        plain = [x for x in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(x)]
        out = "".join(LOOK_ALIKES.get(x, x if x.isalpha() else " ") for x in plain)
        if plain and not out and not unicodedata.combining(chr(code)):
            out = " "
        self[code] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower-case plain letters, with words separated and surrounded by spaces."""
    text = text or ""
    if "!" in text:
        text = _SIGN_INSIDE.sub("i", text)
    return f" {text.translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the fitted link from weights to a chance."""
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 2.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            out.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            folded = f" {' '.join(fold(phrase).split())}"
            out.add_word(folded, (len(folded), None))
        if len(out):
            out.make_automaton()
        return out


def _measure(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """(sum of weights found, the same for each hundred words)."""
    folded = fold(text)
    if not len(automaton):
        return 0.0, 0.0
    found, excused = {}, []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            found[start] = max(weight, found.get(start, 0.0))
    if not found:
        return 0.0, 0.0
    total = sum(weight for start, weight in found.items() if not any(a <= start <= b for a, b in excused))
    return total, 100 * total / max(20, len(folded.split()))


def _features(automaton: ahocorasick.Automaton, texts: list[str | None]) -> np.ndarray:
    measured = np.array([_measure(automaton, text) for text in texts]).reshape(-1, 2)
    return np.column_stack([np.ones(len(measured)), np.log1p(measured)])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a word with a given beginning; "" counts the texts."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            own = set(fold(text).split())
            counts[label > 0].update({word[:n] for word in own for n in STEM_LENGTHS if n <= len(word)} | {""})
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[x] for x in stems], pa.int64()) for c in counts)],
                                     ["stem", "clean", "toxic"])


def _choose(counts) -> dict[str, float]:
    """The strongest word beginnings, none of which begins another."""
    chosen: dict[str, float] = {}
    for stem, weight in zip(counts["stem"], counts["weight"]):
        if not any(stem[:n] in chosen for n in range(len(stem) + 1)) and not any(x.startswith(stem) for x in chosen):
            chosen[stem] = float(weight)
        if len(chosen) == LEXICON_ENTRIES:
            break
    return chosen


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn the lexicon from ``labels.toxic`` on at most ``sample_rows`` texts outside the held-out fifth."""
    sample = shared.saved(shared.labelled_sample(docs, labels, "toxic", sample_rows))
    counts = shared.saved(sample.mapInArrow(_count_stems, "stem string, clean long, toxic long")
                          .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    whole = counts.where("stem = ''").first()
    if whole is None or not whole["toxic"]:
        return Lexicon({})
    clean, toxic = whole["clean"], whole["toxic"]
    share = toxic / (clean + toxic)
    log = lambda part, of: f"CASE WHEN {part} > 0 THEN {part} * ln({part} / {of}) ELSE 0 END"
    strong = (counts.where(f"stem != '' and toxic > {share} * (toxic + clean)")
              .withColumn("evidence", F.expr(f"2 * ({log('toxic', f'({share} * (toxic + clean))')}"
                                             f" + {log('clean', f'({1 - share} * (toxic + clean))')})"))
              .withColumn("weight", F.expr(f"ln((toxic + 0.5) / {toxic + 1.0}) - ln((clean + 0.5) / {clean + 1.0})"))
              .where(F.col("evidence") >= LEAST_EVIDENCE).where("weight >= 2")
              .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(10 * LEXICON_ENTRIES).toPandas())
    lexicon = Lexicon(_choose(strong))
    measured = sample.mapInArrow(_measure_sample(lexicon), "label double, total double, rate double").toPandas()
    return Lexicon(lexicon.weights, lexicon.exceptions, _fit_curve(measured))


def _measure_sample(lexicon: Lexicon) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = _features(automaton, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 1]), pa.array(found[:, 2])],
                                             ["label", "total", "rate"])
    return measure


def _fit_curve(measured) -> tuple[float, float, float]:
    """Logistic regression with a small penalty, by Newton steps."""
    x = np.column_stack([np.ones(len(measured)), measured["total"], measured["rate"]])
    y, beta = measured["label"].to_numpy(float), np.zeros(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - chance) - 0.1 * beta
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        beta = beta + np.clip(step, -2, 2)
    return tuple(float(b) for b in beta)


def _score(lexicon: Lexicon) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(texts), 256):
                part = batch.slice(first, 256)
                found = _features(automaton, part.column("text").to_pylist()) @ np.array(lexicon.curve)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text, ...), whole texts, higher for more toxic ones.

    A null or empty text scores as one without matches.  Repeated rows and null
    identifiers stay; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(lexicon), f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents`` with a lexicon learnt from ``labels``."""
    docs = shared.documents(spark, folder)
    lexicon = train(docs, read_table(spark, folder, "labels"))
    return (toxicity_scores(docs, lexicon)
            .select("doc_id", shared.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
