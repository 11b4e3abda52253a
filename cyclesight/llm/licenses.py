"""Licence phrases and notices in documents.

Notices are found by an exact set-similarity join between text blocks and
templates: a block matches if it holds at least a share ``containment`` of a
template's distinct words. Blocks are twice as long as the template and start at every
template length, so a notice lies in one of them wherever it stands.

A template's words are ordered by how many documents have them, rarest first.

* Prefix filter: a match must share one of the first ``size - needed + 1`` words,
  so only those words bring up blocks.
* Length filter: a block needs at least ``needed`` words.
* Positional filter: words rarer than the first shared one are missing, and what
  follows it in the template must still suffice.

Blocks that remain are verified by counting the shared words. All of it runs on
Spark's own expressions.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclesight.llm.license_texts import NOTICES, PHRASES
from cyclesight.llm.tables import stored

#: Whatever separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _template_words(notice: str) -> list[str]:
    return re.findall("[0-9a-z]+", notice.lower())


def _phrase_starts(words: Column) -> Column:
    """Start of every phrase and its number, as ``start * len(PHRASES) + number``."""
    phrases = [p.split() for p in PHRASES]

    def code(word: Column, at: Column) -> Column:
        found = F.lit(None).cast("int")
        for k, phrase in enumerate(phrases):
            rest = [F.get(words, at + i) == w for i, w in enumerate(phrase) if i]
            here = word == phrase[0]
            for condition in rest:
                here = here & condition
            found = F.when(here, at * len(phrases) + k).otherwise(found)
        return found

    possible = F.arrays_overlap(words, literal(sorted({p[-1] for p in phrases})))
    starts = F.filter(F.transform(words, code), lambda x: x.isNotNull())
    return F.when(possible, starts).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.8) -> DataFrame:
    """Licences that documents name or quote.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        notices: template texts by label; common public notices by default.
        containment: share of a template's distinct words that a block must hold.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of the
        phrases), ``first_word`` and ``last_word`` (their smallest and largest
        start, from 0), ``base_labels``, ``labels`` (those of matching notices
        too; both distinct, sorted, joined by commas) and ``score``: 1 if a
        phrase stands in full, else the largest containment of a match, else 0.
        A null text counts as empty, without words or labels.
    """
    templates = {label: _template_words(text) for label, text in (notices or NOTICES).items()}
    needed = {label: ceil(containment * len(set(words)) - 1e-9) for label, words in templates.items()}
    vocabulary = sorted({w for words in templates.values() for w in words})

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), SEPARATORS), "")
    shared = docs.select("doc_id", words.alias("words")).select(
        "doc_id", "words", F.array_intersect("words", literal(vocabulary)).alias("known")
    )
    enough = F.lit(False)
    for label, own in templates.items():
        enough = enough | (F.size(F.array_intersect("known", literal(sorted(set(own))))) >= needed[label])
    enough = (F.size("known") >= min(needed.values())) & enough
    scanned = stored(
        shared.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _phrase_starts(F.col("words")).alias("starts"),
            "known",
            F.when(enough, F.col("words")).alias("words"),
        ),
        "license-words",
    )

    counted = scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counted}
    ordered = {label: sorted(set(own), key=lambda w: (frequency.get(w, 0), w)) for label, own in templates.items()}
    entries = [
        F.struct(
            F.lit(word).alias("word"),
            F.lit(label).alias("label"),
            F.lit(rank).alias("rank"),
            F.lit(len(own)).alias("size"),
            F.lit(needed[label]).alias("needed"),
            F.lit(len(templates[label])).alias("length"),
        )
        for label, own in ordered.items()
        for rank, word in enumerate(own)
    ]
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    quoted = scanned.where("words is not null").select("row", "n_words", F.posexplode("words").alias("at", "word"))
    own_block = F.floor(F.col("at") / F.col("length"))
    hits = stored(
        quoted.join(index, "word")
        .withColumn("block", F.explode(F.array(own_block - 1, own_block)))
        .where("block >= 0")
        .select("row", "label", "block", "rank", "size", "needed", (F.col("n_words") - F.col("block") * F.col("length")).alias("left")),
        "license-hits",
    )
    candidates = (
        hits.where("rank < size - needed + 1 and left >= needed")
        .groupBy("row", "label", "block", "size", "needed")
        .agg(F.min("rank").alias("first"))
        .where("size - first >= needed")
        .select("row", "label", "block")
    )
    matches = (
        hits.join(candidates, ["row", "label", "block"])
        .groupBy("row", "label", "block", "size", "needed")
        .agg(F.size(F.collect_set("rank")).alias("shared"))
        .where("shared >= needed")
        .groupBy("row")
        .agg(F.collect_set("label").alias("matched"), F.max(F.col("shared") / F.col("size")).alias("containment"))
    )

    names = literal(list(PHRASES.values()))
    places = F.transform("starts", lambda x: F.floor(x / len(PHRASES)))
    base = F.array_sort(F.array_distinct(F.transform("starts", lambda x: F.get(names, x % len(PHRASES)))))
    matched = F.coalesce("matched", F.array().cast("array<string>"))
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, matched)), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
