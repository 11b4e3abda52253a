"""Language identification for texts that may mix languages.

A text is taken as a mixture: each letter trigram is drawn from one of the
languages, in unknown proportions. Expectation-maximisation estimates the
proportions from the trigram probabilities of the learned languages. A language
stays in the set only if it raises the log-likelihood by more than a penalty
(Lui, Lau and Baldwin, 2014, "Automatic Detection and Language Identification of
Multilingual Documents").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed into this many cells, which bounds the model at 256 KB a language.
CELLS = 1 << 16
#: Weight of the penalty: log-likelihood that each further language must add, per log trigram.
PENALTY = 3.0
#: Label of texts without letters.
UNDETERMINED = "und"

PREDICTION = "struct<lang: string, score: double, languages: array<string>, shares: array<double>>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_cells(text: str | None) -> np.ndarray:
    """Cell of every letter trigram of the lower-cased text; a word's edge counts as a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    c = np.concatenate(([0], np.where(letter, codes, 0)[kept], [0])).astype(np.uint32)
    mixed = c[:-2] * np.uint32(2654435761) + c[1:-1] * np.uint32(2246822519) + c[2:] * np.uint32(3266489917)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(16)).astype(np.int64)[c[1:-1] > 0]


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities: a row for each cell and a column for each language."""

    languages: list[str]
    probability: np.ndarray

    def mixture(self, text: str | None) -> tuple[list[str], list[float]]:
        """The languages of a text with their shares, largest first; none for a text without letters."""
        # Equal trigrams count together: a text takes no more room than the model.
        cells, counts = np.unique(trigram_cells(text), return_counts=True)
        if not len(cells) or not self.languages:
            return [], []
        table = self.probability[cells]
        chosen = np.arange(len(self.languages))
        shares, fit = _proportions(table, counts)
        least = PENALTY * np.log(counts.sum() + 1)
        # If all but the largest can go together, each of them can go alone.
        fewer = np.array([shares.argmax()])
        while len(chosen) > 1:
            next_shares, next_fit = _proportions(table[:, chosen[fewer]], counts)
            if fit - next_fit <= least:
                chosen, shares, fit = chosen[fewer], next_shares, next_fit
            elif len(fewer) == len(chosen) - 1:
                break
            fewer = np.delete(np.arange(len(chosen)), shares.argmin())
        order = np.argsort(-shares, kind="stable")
        return [self.languages[i] for i in chosen[order]], shares[order].tolist()


def _proportions(table: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximum-likelihood shares of the columns by expectation-maximisation, and the log-likelihood.

    Row i of the table was drawn ``counts[i]`` times.
    """
    n, k = counts.sum(), table.shape[1]
    counts = counts.astype(table.dtype)
    shares = np.full(k, 1 / k, table.dtype)
    for _ in range(100 if k > 1 else 0):
        moved = shares * ((counts / (table @ shares)) @ table) / n
        done = np.abs(moved - shares).max() < 1e-4
        shares = moved
        if done:
            break
    shares = shares / shares.sum()
    return shares.astype(np.float64), float((counts * np.log(table @ shares)).sum(dtype=np.float64))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams over all rows of ``text`` and ``lang`` whose lang is not null.

    Each task sums its own rows first. What reaches Spark's driver is at most
    one number per language and cell.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                cells = trigram_cells(text.as_py())
                counts.setdefault(lang, np.zeros(CELLS, np.int64))
                counts[lang] += np.bincount(cells, minlength=CELLS)
        for lang, row in counts.items():
            seen = np.flatnonzero(row)
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "cell", "n"])

    labelled = docs.where("lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = labelled.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {lang: i for i, lang in enumerate(languages)}
    seen = np.zeros((CELLS, len(languages)))
    seen[table.column("cell").to_numpy(), [place[x] for x in names]] = table.column("n").to_numpy()
    smoothed = seen + 0.5
    return LanguageModel(languages, (smoothed / smoothed.sum(axis=0)).astype(np.float32))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Column of ``lang``, ``score`` (its share of the text), and all ``languages`` with ``shares``.

    A null text, or one without letters, gives ``und``, score 0 and empty lists.
    Equal shares go to the language that sorts first.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.mixture(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([x[0][0] if x[0] else UNDETERMINED for x in found], pa.string()),
                pa.array([min(1.0, x[1][0]) if x[1] else 0.0 for x in found], pa.float64()),
                pa.array([x[0] for x in found], pa.list_(pa.string())),
                pa.array([x[1] for x in found], pa.list_(pa.float64())),
            ],
            names=["lang", "score", "languages", "shares"],
        )

    return predict(text.cast("string"))


def held_out() -> Column:
    """True for the quarter of documents that training leaves out, drawn by the hash of the doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``languages``
    and ``shares``, one row per input row. Without any label all rows are ``und``.
    """
    model = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.languages", "p.shares")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told: texts that are null or have no letters go."""
    model = learn_languages(docs.where(~held_out()))
    return docs.where(predict_language(model, F.col("text"))["lang"] != UNDETERMINED)
