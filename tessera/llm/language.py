"""Language of web pages from several pieces of evidence.

Bayes' rule combines the likelihood of the page's text under each language, the
language that its markup declares, and a prior for its host. The prior is
smoothed down a hierarchy: all pages, the address suffix, the registered
domain, the host; each level leans on the one above by a few pages' worth.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of, written

FIT_ROWS = 5_000
SLOTS = 1 << 15
SMOOTHING = 5.0  # pages' worth of the level above
TEXT_WEIGHT = 0.2  # neighbouring letters depend on each other, so their evidence counts in part
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
DECLARED = r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})"


def letter_slots(text: str) -> np.ndarray:
    """Hashed runs of three letters of a text, with white space and digits as one space."""
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    if not letters or len(codes) < 3:
        return np.empty(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return ((mixed ^ mixed >> np.uint64(17)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LetterModel:
    """The log-likelihood of each hashed run of letters under each language."""

    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray:
        slots = letter_slots(text)
        return self.weights[:, slots].sum(axis=1) if len(slots) else np.zeros(len(self.languages))


def fit_letters(texts: DataFrame, text: str = "text", language: str = "lang", fit_rows: int = FIT_ROWS) -> LetterModel:
    """Learn the letter runs of each language from at most ``fit_rows`` labelled texts for each, chosen by hash."""
    rows = texts.filter(qcol(language).isNotNull()).select(qcol(language).alias("lang"), text_of(text).alias("text"))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        raise ValueError("no text has a language")
    share = F.lit(1.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, fit_rows / count)).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    languages = sorted(counts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), SLOTS), np.int64)
        for batch in small_batches(batches):
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                table[languages.index(name)] += np.bincount(letter_slots(value.as_py()), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(languages), pa.array(list(table), pa.list_(pa.int64()))], names=["lang", "counts"])

    total = np.zeros((len(languages), SLOTS))
    slots = sample.mapInArrow(counted, "lang string, counts array<bigint>").select("lang", F.posexplode("counts").alias("slot", "n")) \
        .filter("n > 0").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    total[[languages.index(name) for name in slots["lang"]], slots["slot"].to_numpy(int)] = slots["n"]
    total += 0.5
    return LetterModel(languages, np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32))


def visible_text(markup: str) -> str:
    """What a reader sees of a page, roughly: no scripts, styles, comments or tags."""
    return html.unescape(HIDDEN.sub(" ", markup))


def _normalised(column: Column) -> Column:
    """The numbers of an array as shares of their sum."""
    total = F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
    return F.transform(column, lambda v: v / total)


def identify(pages: DataFrame, model: LetterModel, key: str = "page_id", url: str = "url", markup: str = "html",
             smoothing: float = SMOOTHING) -> DataFrame:
    """The most probable language of every page and its probability.

    One row per input row: the key, ``language``, ``probability``,
    ``text_language`` (by the text alone), ``declared`` and ``host``. Null or
    empty markup leaves the host's evidence, a null address that of all pages;
    ties go to the first language by name. Repeated rows each count as a page;
    other columns are ignored.
    """
    spark, languages, n = pages.sparkSession, model.languages, len(model.languages)
    address = F.lower(F.coalesce(F.regexp_extract(text_of(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    parts = F.split("host", r"\.")

    @F.pandas_udf("array<double>")
    def text_evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            found = []
            for value in values:
                scores = model.likelihoods(visible_text(value or "")).astype(float) * TEXT_WEIGHT
                shares = np.exp(np.maximum(scores - scores.max(), -50.0))  # no text rules a language out
                found.append((shares / shares.sum()).tolist())
            yield pd.Series(found)

    rows = pages.select(qcol(key).alias("key"), address.alias("host"), F.lower(F.regexp_extract(text_of(markup), DECLARED, 1)).alias("declared"),
                        text_evidence(text_of(markup)).alias("text")) \
        .withColumn("suffix", F.element_at(parts, -1)) \
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0))
    rows = written(spark, rows, "page_evidence")

    def sums(*by: str) -> DataFrame:
        """For each group, the pages' worth of each language by text alone."""
        found = rows.groupBy(*by).agg(*[F.sum(F.col("text")[i]).alias(f"s{i}") for i in range(n)])
        return found.select(*by, F.array(*[f"s{i}" for i in range(n)]).alias("n_" + (by[-1] if by else "all")))

    # A page's own text is taken out of each count, so that it isn't used twice.
    def level(count: str, above: Column) -> Column:
        others = F.zip_with(F.col(count), F.col("text"), lambda a, b: F.greatest(a - b, F.lit(0.0)))
        return _normalised(F.zip_with(others, above, lambda a, b: a + smoothing * b))

    every = [float(v) for v in (sums().first()["n_all"] if rows.take(1) else [1.0] * n)]
    prior = F.array(*[F.lit((v + 1) / (sum(every) + n)) for v in every])
    joined = rows.join(sums("suffix"), "suffix").join(sums("suffix", "domain"), ["suffix", "domain"]) \
        .join(sums("host"), "host").join(sums("declared"), "declared")
    joined = joined.withColumn("prior", prior)
    for count in ("n_suffix", "n_domain", "n_host"):
        joined = joined.withColumn("prior", level(count, F.col("prior")))
    # How often pages of each language declare what this one does.
    declares = F.zip_with(F.zip_with("n_declared", "text", lambda a, b: F.greatest(a - b, F.lit(0.0))),
                          F.array(*[F.lit(v + 1) for v in every]), lambda a, b: (a + 0.1) / b)
    weight = _normalised(F.zip_with(F.zip_with("text", "prior", lambda a, b: a * b), declares, lambda a, b: a * b))
    names = F.array(*[F.lit(name) for name in languages])
    best = lambda c: F.element_at(names, F.array_position(c, F.array_max(c)).cast("int"))
    return joined.withColumn("weight", weight).select(
        F.col("key").alias(key), best(F.col("weight")).alias("language"), F.array_max("weight").alias("probability"),
        best(F.col("text")).alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host"))
