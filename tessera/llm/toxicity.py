"""Toxicity scores from a lexicon that is learned with the model.

The terms that mark labelled toxic texts are kept in a trie. A Levenshtein
automaton runs over it, so that misspelled terms are found as well. A window
around each hit tells quotation from abuse, and a logistic model turns what is
left into the probability of the label.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of, written

FIT_ROWS = 20_000
STEM_LETTERS = 4  # of the shortest stem
FUZZY_LETTERS = 5  # of the shortest term that may be misspelled
FORM_TEXTS = 3  # toxic texts that have a form of a stem, for it to count as one
PURITY = 0.95
WINDOW = 5
EDGES = ".,;:!?\"'()[]{}*_-<>«»„“”‘’"
QUOTES = "\"«»„“”"
# Words that report or name a term instead of using it, in English, German, French and Spanish.
REPORTING = frozenset("said says called word term quote quoted wrote sagte nannte wort zitat dit appelé mot citation dijo llamó palabra cita".split())
SEEN = 1_000_000


class FuzzyLexicon:
    """A trie of terms and stems, and the Levenshtein automaton over it.

    A term matches a word with at most one letter replaced, left out or added,
    if it has enough letters; a stem matches the words that begin with it. The
    automaton's states are sets of (trie node, edits so far) and are made when
    first met.
    """

    def __init__(self, terms: list[str], stems: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}  # node: edits allowed there
        self.stems: set[int] = set()
        self.fuzzy: set[int] = {0}  # nodes on the way to a term that may be misspelled
        for word, is_stem in [*((term, False) for term in terms), *((stem, True) for stem in stems)]:
            path = [0]
            for letter in word:
                path.append(self.nodes[path[-1]].setdefault(letter, len(self.nodes)))
                if path[-1] == len(self.nodes):
                    self.nodes.append({})
            if is_stem:
                self.stems.add(path[-1])
            else:
                self.ends[path[-1]] = int(len(word) >= FUZZY_LETTERS)
                self.fuzzy.update(path if len(word) >= FUZZY_LETTERS else ())
        self.ids: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.accepts: list[int] = []  # edits of the best match that may end here, -1 for none
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of the state for ``places`` and what they reach by leaving out a term's letter."""
        places = places | {(child, 1) for node, edits in places if not edits and node in self.fuzzy
                           for child in self.nodes[node].values() if child in self.fuzzy}
        key = frozenset(places)
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.accepts.append(min((edits for node, edits in key if edits <= self.ends.get(node, -1)), default=-1))
        return self.ids[key]

    def _step(self, state: int, letter: str) -> int:
        """The next state; -1 if no term can match any more, -2 once a stem has."""
        places = set()
        for node, edits in self.sets[state]:
            child = self.nodes[node].get(letter)
            if child is not None:
                if child in self.stems and not edits:
                    return -2
                places.add((child, edits))
            if not edits and node in self.fuzzy:
                places.add((node, 1))
                places |= {(other, 1) for other in self.nodes[node].values() if other in self.fuzzy}
        return self._state(places) if places else -1

    def edits(self, word: str) -> int:
        """0 for a term or a word on a stem, 1 for a misspelled term, -1 for any other word."""
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            if step is None:
                step = self.steps[state][letter] = self._step(state, letter)
            if step < 0:
                return 0 if step == -2 else -1
            state = step
        return self.accepts[state]


@dataclass
class ToxicityModel:
    """What is learned from labelled texts; small, and the same for any size of corpus."""

    terms: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    ordinary: set[str] = field(default_factory=set)  # words near a term that clean texts use
    weights: list[float] = field(default_factory=lambda: [0.0] * 7)

    def score(self, text: Column) -> Column:
        """The probability that the text is toxic, as a column expression."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            reader = HitReader(model)
            for texts in batches:
                found = np.array([reader.features(value or "") for value in texts], float).reshape(-1, 6)
                yield pd.Series(_probability(found, np.array(model.weights)))

        return scored(text)


class HitReader:
    """Finds a model's terms in texts. Words that were looked up once are remembered, up to a bound."""

    def __init__(self, model: ToxicityModel):
        self.lexicon, self.ordinary = FuzzyLexicon(model.terms, model.stems), model.ordinary
        self.clean: set[str] = set()

    def hits(self, text: str) -> tuple[list[str], dict[str, int]]:
        """The text's words as they stand in it, and the edits of those that match."""
        words = text.lower().split()
        found = {}
        for word in set(words) - self.clean:
            bare = word.strip(EDGES)
            edits = self.lexicon.edits(bare)
            if edits < 0 or edits and bare in self.ordinary:
                self.clean.add(word)
            else:
                found[word] = edits
        if len(self.clean) > SEEN:
            self.clean.clear()
        return words, found

    def features(self, text: str) -> tuple[float, ...]:
        words, found = self.hits(text)
        used, misspelled, quoted = 0.0, 0.0, 0.0
        if found:
            open_quotes, inside = 0, []
            for word in words:  # whether each word lies between quotation marks
                marks = sum(word.count(mark) for mark in QUOTES)
                inside.append(bool(open_quotes % 2 or marks))
                open_quotes += marks
            for at, word in enumerate(words):
                if word in found:
                    near = words[max(0, at - WINDOW):at + WINDOW + 1]
                    mention = 0.7 * inside[at] + 0.3 * any(w.strip(EDGES) in REPORTING for w in near)
                    quoted += mention
                    used += (1 - mention) * (found[word] == 0)
                    misspelled += (1 - mention) * (found[word] == 1)
        return (min(1.0, used), math.log1p(used), min(1.0, misspelled), math.log1p(quoted),
                math.log1p(100 * (used + misspelled) / max(1, len(words))), math.log1p(len(words)) / 10)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn terms, stems and weights from labelled texts.

    At most ``fit_rows`` labelled keys are used, chosen by a hash of the key,
    so the choice is repeatable; equal texts count once. Null labels are left
    out. Without labels of both kinds the model gives every text the share of
    toxic labels.
    """
    spark = docs.sparkSession
    chosen = labels.filter(qcol(label).isNotNull()).select(qcol(key).alias("__key"), qcol(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("__key"), "label").limit(fit_rows)
    texts = docs.select(qcol(key).alias("__doc"), text_of(text).alias("text"))
    sample = written(spark, texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__key"))  # at most fit_rows rows
                     .select("text", "label").dropDuplicates(["text"]), "toxicity_sample")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    model = ToxicityModel(weights=[math.log(share / (1 - share))] + [0.0] * 6)
    if not 0 < toxic < total:
        return model
    model.terms, model.stems = _lexicon(sample, total, toxic)

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = HitReader(model)
        for batch in small_batches(batches):
            rows = [(word.strip(EDGES), y) for text, y in zip(*(c.to_pylist() for c in batch.columns))
                    for word, edits in reader.hits(text)[1].items() if edits]
            yield pa.RecordBatch.from_pylist([{"form": form, "label": y} for form, y in rows],
                                             pa.schema([("form", pa.string()), ("label", pa.int32())]))

    near = sample.mapInArrow(forms, "form string, label int").groupBy("form").agg(F.avg("label").alias("share"))
    model.ordinary = {row["form"] for row in near.filter("share < 0.5").collect()}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = HitReader(model)
        for batch in small_batches(batches):
            found = np.array([reader.features(text) for text in batch.column(0).to_pylist()], float).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(c) for c in found.T)], names=["label", *(f"x{i}" for i in range(6))])

    table = sample.mapInArrow(features, "label int, " + ", ".join(f"x{i} double" for i in range(6))).toPandas()
    x = np.c_[np.ones(len(table)), table.iloc[:, 1:].to_numpy(float)]
    y, weights = table["label"].to_numpy(float), np.array(model.weights)
    ridge = np.diag([1e-3] + [0.1] * 6)
    for _ in range(30):  # Newton's method
        p = _probability(x[:, 1:], weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    model.weights = weights.tolist()
    return model


def _lexicon(sample: DataFrame, total: int, toxic: int) -> tuple[list[str], list[str]]:
    """Terms and stems that nearly only toxic texts use, too often for chance."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in small_batches(batches):
            for text, y in zip(*(c.to_pylist() for c in batch.columns)):
                words = {word.strip(EDGES) for word in text.lower().split()}
                counts[y].update({word[:n] + "*" for word in words for n in range(STEM_LETTERS, min(len(word), 16) + 1)})
                counts[y].update(word for word in words if 0 < len(word) <= 40)
        names = list(counts[1])  # what no toxic text of this task has can't make a term here, but counts against it elsewhere
        names += [name for name in counts[0] if name not in counts[1]]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
                                          pa.array([counts[0][n] for n in names], pa.int64())], names=["name", "toxic", "clean"])

    counted = sample.mapInArrow(prefixes, "name string, toxic bigint, clean bigint") \
        .groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The evidence against chance, in nats; the margin covers the many names that are tried.
    base, share = toxic / total, F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    form = ~F.col("name").endswith("*") & (F.col("toxic") >= FORM_TEXTS)
    pure = counted.filter((share >= PURITY) & ((evidence > 14) | form)).select("name", "toxic", (evidence > 14).alias("sure")).collect()
    found = {row["name"]: row["toxic"] for row in pure if row["sure"]}
    terms, stems = [], []
    longer: dict[str, int] = {}
    for name, count in found.items():
        if name.endswith("*"):
            longer[name[:-2]] = max(longer.get(name[:-2], 0), count)
    for name in sorted(found, key=len):
        word = name.rstrip("*")
        if any(word.startswith(stem) for stem in stems):
            continue
        if not name.endswith("*"):
            terms.append(word)
        elif max(longer.get(word, 0), found.get(word, 0)) < 0.8 * found[name]:
            stems.append(word)
    # A stem matches exact beginnings only; the forms on it are terms too, so that they may be misspelled.
    forms = {row["name"] for row in pure if len(row["name"]) >= FUZZY_LETTERS and row["name"].startswith(tuple(stems)) and not row["name"].endswith("*")}
    return [t for t in terms if t not in forms and not t.startswith(tuple(stems))] + sorted(forms), stems
