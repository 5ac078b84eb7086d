"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters.  An Aho-Corasick automaton
then finds every term of the lexicon in one pass.  A term is a whole word or
the beginning of a longer one, and doesn't count inside an exception phrase.
The summed weights, alone and per word, give the score.

The lexicon and the score's coefficients are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import stored
from strata.llm.texts import groups

#: Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁԛοαινρτκ" "013457",
    "aeopcyxijsdqoaivptk" "oieast")
#: Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pathetic fallacy", "clown fish", "sore loser", "pond scum", "idiot proof",
              "worthless check", "class clown", "white trash compactor")
#: Learning looks at no more labelled documents than this, chosen by a hash of their id.
MOST_LEARNED = 20_000
#: A term must stand in this share of the toxic documents, and have this weight: the log of how much more often it stands there.
LEAST_SHARE, LEAST_WEIGHT, MOST_TERMS = 0.01, 3.0, 3000
#: Labelled texts are near copies if this many independent hashes each pick the same one of their long words.
LOOKS = 4
#: A word's beginning may be a term from this length on.
LEAST_STEM = 5
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(LOOK_ALIKES)


def candidate_terms(text: str) -> set[str]:
    """Every different word ("word") and every beginning of a longer word ("wor*") of a folded text."""
    words = set(_WORD.findall(text))
    return words | {f"{w[:n]}*" for w in words for n in range(LEAST_STEM, len(w))}


@dataclass(frozen=True)
class Lexicon:
    """Weights by term; the coefficients turn a constant, the log of the sum and the log of the sum per 100 words into log odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 1.0)


class Matcher:
    """Finds a lexicon's terms; built once per task."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        entries: dict[str, list[float | None]] = {}  # whole word, longer word; none of both: a phrase
        for term, weight in lexicon.weights.items():
            entries.setdefault(term.rstrip("*"), [None, None])[term.endswith("*")] = weight
        for phrase in lexicon.exceptions:
            entries.setdefault(fold(phrase), [None, None])
        for text, (whole, longer) in entries.items():
            self.automaton.add_word(text, (len(text), whole, longer))
        if entries:
            self.automaton.make_automaton()

    def total(self, folded: str) -> float:
        """Summed weights, the heaviest term of each word counting, outside exception phrases."""
        if not len(self.automaton):
            return 0.0
        found: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, whole, longer) in self.automaton.iter(folded):
            start = end + 1 - length
            if start and folded[start - 1].isalpha():
                continue
            goes_on = folded[end + 1:end + 2].isalpha()
            if whole is None and longer is None:
                if not goes_on:
                    spared.append((start, end))
                continue
            weight = longer if goes_on else whole
            if weight is not None:
                found[start] = max(weight, found.get(start, 0.0))
        return sum(w for at, w in found.items() if not any(a <= at <= b for a, b in spared))

    def features(self, text: str | None) -> tuple[float, float]:
        folded = fold(text or "")
        total = self.total(folded)
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + folded.count("\n") + 1)) if total else 0.0


def _count_terms(documents: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """In how many documents each term stands; with ``known``, only those terms are counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in groups(batches, "text"):
            for text in batch.column("text").to_pylist():
                terms = candidate_terms(fold(text or ""))
                counts.update(terms if known is None else terms & known)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "documents"])

    return documents.select("text").mapInArrow(run, "term string, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, slightly regularised."""
    x, w = np.column_stack((np.ones(len(features)), features)), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.diag([1e-6, 0.01, 0.01])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - toxic) + penalty @ w)
    return tuple(map(float, w))


def learn_lexicon(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                  exceptions: Sequence[str] = EXCEPTIONS, most_documents: int = MOST_LEARNED, most_terms: int = MOST_TERMS) -> Lexicon:
    """Learn up to ``most_terms`` terms, their weights and the coefficients from at most ``most_documents`` labelled documents.

    Documents without text, or whose label is null, teach nothing; near copies,
    on whose words several hashes agree, count once.  Without a labelled toxic and
    a labelled clean document the lexicon is empty.
    """
    chosen = (labels.where(F.col(toxic).isNotNull()).select(F.col(id).alias("id"), (F.col(toxic) > 0).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_documents))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{7,}"), F.lit(0))
    look = F.array(*[F.array_min(F.transform(words, lambda w, k=k: F.xxhash64(w, F.lit(k)))) for k in range(LOOKS)])
    sample = documents.select(F.col(id).alias("doc"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("doc") == F.col("id"))
    sample = stored(sample.where("text IS NOT NULL").select("toxic", "text", F.when(F.size(words) > 0, look).otherwise(F.array(F.xxhash64("text"))).alias("look"))
                    .groupBy("toxic", "look").agg(F.min("text").alias("text")).drop("look"))
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, tuple(exceptions))
    frequent = (_count_terms(sample.where("toxic")).where(F.col("documents") >= max(3, LEAST_SHARE * n_toxic))
                .orderBy(F.desc("documents"), "term").limit(20 * most_terms).collect())
    clean = {r["term"]: r["documents"] for r in _count_terms(sample.where("NOT toxic"), frozenset(r["term"] for r in frequent)).collect()}
    weights = {r["term"]: math.log((r["documents"] + 0.5) / (n_toxic + 1)) - math.log((clean.get(r["term"], 0) + 0.5) / (n_clean + 1)) for r in frequent}
    heaviest = sorted((-w, t) for t, w in weights.items() if w >= LEAST_WEIGHT)[:most_terms]
    lexicon = Lexicon({t: -w for w, t in heaviest}, tuple(exceptions))
    rows = _features(sample, lexicon, ["toxic"]).collect()
    found = np.array([(r["total"], r["density"]) for r in rows])
    return Lexicon(lexicon.weights, lexicon.exceptions, _fit(found, np.array([float(r["toxic"]) for r in rows])))


def _features(documents: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in groups(batches, "text"):
            found = np.array([matcher.features(x) for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(found[:, 0]), pa.array(found[:, 1])], [*keep, "total", "density"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in keep)
    return documents.select(*keep, "text").mapInArrow(run, f"{kinds}, total double, density double")


def score_toxicity(documents: DataFrame, lexicon: Lexicon, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id and score, from 0 to 1.

    A null or empty text has no hits and so the lowest score.  Repeated rows
    are scored alike, an empty table gives an empty result, and other columns
    are ignored.
    """
    constant, by_total, by_density = lexicon.coefficients
    odds = F.lit(constant) + by_total * F.col("total") + by_density * F.col("density")
    chosen = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return _features(chosen, lexicon, ["id"]).select(F.col("id").alias(id), (1 / (1 + F.exp(-odds))).alias("score"))
