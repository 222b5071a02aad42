"""Language of texts, by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything between letters becomes one space.  Runs of
one to four characters are hashed into a fixed number of buckets.  Training counts
the buckets of each language; a text gets the language under which its buckets are
most likely.  The model is one row of weights per language, so its size depends
neither on the number nor on the length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.llm.wordhash import mix

SAMPLE_ROWS = 10_000      # texts of each language that the model learns from, about
BUCKETS = 1 << 16
LENGTHS = (1, 2, 3, 4)
SMOOTHING = 0.5
UNKNOWN = "und"
_PIECE = 1 << 20          # characters handled at a time
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each with single spaces around its words, and where each text starts and ends."""
    spaced = [f" {(text or '').lower()} " for text in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *map(len, spaced)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]     # the first space after a word
    keep[ends[:-1]] = True      # and the one before the text
    count = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=count[1:])
    return np.where(letter, codes, 32)[keep], count[ends]


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every n-gram, a bounded number at a time; none crosses from one text to the next."""
    codes, ends = _characters(texts)
    for first in range(0, len(codes), _PIECE):
        own = codes[first:first + _PIECE + max(LENGTHS) - 1].astype(np.uint64)
        starts = min(_PIECE, len(own))
        text = np.searchsorted(ends, np.arange(first, first + len(own)), "right") - 1
        rolling = np.zeros(starts, np.uint64)
        for length in range(1, max(LENGTHS) + 1):
            starts = min(starts, len(own) - length + 1)
            rolling = (rolling[:starts] + own[length - 1:length - 1 + starts] + np.uint64(length)) * _STEP
            if length in LENGTHS:
                whole = text[:starts] == text[length - 1:length - 1 + starts]
                yield text[:starts][whole], (mix(rolling[whole]) % np.uint64(BUCKETS)).astype(np.int64)


def _parts(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about a piece in all, with the number of the first."""
    first = size = 0
    for number, text in enumerate(texts):
        size += len(text or "") + 2
        if size >= _PIECE or number == len(texts) - 1:
            yield first, texts[first:number + 1]
            first, size = number + 1, 0


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each the log-probability of every bucket and of the language itself."""
    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray

    def log_chances(self, texts: list[str | None]) -> np.ndarray:
        """One row for each text, one column for each language; only the buckets that occur are read."""
        out = np.tile(self.priors, (len(texts), 1))
        for first, part in _parts(texts):
            for text, bucket in ngrams(part):
                for column, weights in enumerate(self.weights):
                    out[first:first + len(part), column] += np.bincount(text, weights[bucket], len(part))
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of the texts of each language, added up over the whole task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        own = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for lang in set(own):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, part in _parts(texts[own == lang].tolist()):
                for _, bucket in ngrams(part):
                    total += np.bincount(bucket, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         ["lang", "bucket", "n"])


def _weights(counts: pd.DataFrame) -> pd.DataFrame:
    """All bucket weights of one language in a single row."""
    total = np.full(BUCKETS, SMOOTHING)
    total[counts["bucket"]] += counts["n"]
    return pd.DataFrame({"lang": [counts["lang"].iloc[0]], "weights": [np.log(total / total.sum()).astype(np.float32).tobytes()]})


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents outside the held-out fifth.

    Languages are weighed by all their documents.  Their n-grams are counted on
    about ``sample_rows`` documents of each, chosen by a hash of the identifier, so
    rare languages are learnt as well as common ones.  Rows without a language or
    a letter teach nothing.
    """
    known = docs.where(~shared.held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    learnt = (known.where((place < share) | (share == 1)).select("lang", "text")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").applyInPandas(_weights, "lang string, weights binary").orderBy("lang").collect())
    total = sum(sizes.values())
    return LanguageModel(tuple(row["lang"] for row in learnt), np.stack([np.frombuffer(row["weights"], np.float32) for row in learnt]),
                         np.log([sizes[row["lang"]] / total for row in learnt]))


def _predict(model) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNKNOWN], object)
        for batch in batches:
            chances = model.value.log_chances(batch.column("text").to_pylist())
            lettered = np.array(batch.column("lettered").to_pylist(), bool)
            best = np.full(len(lettered), len(names) - 1)
            score = np.zeros(len(lettered))
            if len(names) > 1 and len(lettered):
                best[lettered] = chances[lettered].argmax(axis=1)
                score[lettered] = 1 / np.exp(chances - chances.max(axis=1, keepdims=True)).sum(axis=1)[lettered]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return predict


def text_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, ...), from its whole text.

    ``score`` is the chance of the predicted language among those learnt.  A text
    that is null or has no letter gets ``und`` and 0, as does every text if nothing
    was learnt.  Repeated rows and null identifiers stay; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", F.when(lettered, F.col("text")).alias("text"), lettered.alias("lettered"))
            .mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, lang_pred string, score double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text of ``documents`` with a model learnt from the labelled ones."""
    docs = shared.documents(spark, folder)
    return text_languages(docs, train(docs)).select("doc_id", shared.held_out().alias("held_out"), "lang_pred", "score")
