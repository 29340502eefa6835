"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks find the plain forms. Loose generators
propose further, overlapping spans; boosted trees judge them by format and
context, and a threshold that is calibrated on spans they haven't seen decides
which are added. The trees learn from plain forms that are rewritten as people
disguise or shorten them, and from spans that fail a check and so can't be
personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.llm.text import small_batches, text_of, written
from tessera.operators.ordered import running_sums

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a match can't begin inside a number, so none is looked for there
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Generators of further spans. Each looks at a bounded stretch of text.
LOOSE = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?:\s?(?:@|\(at\)|\[at\])\s?|\sat\s)[\w-]{1,63}"
                         r"(?:(?:\.|\s?\(dot\)\s?|\s?\[dot\]\s?|\sdot\s)[\w-]{2,63}){1,4}")),
    ("ip", re.compile(r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){2,4}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){4,7})(?![\w:])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{2,6}){2,4}(?![0-9])")),
    ("phone", re.compile(r"(?<![\w.])[+(]{0,2}[0-9]{1,4}\)?(?:[ ./-]?\(?[0-9]{2,5}\)?){2,5}(?![\w])")),
)
DATE = re.compile(r"(?:19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|[0-9]{1,2}[-./ ][0-9]{1,2}[-./ ](?:19|20)[0-9]{2}")
HINTS = re.compile(r"(?i)(mail|kontakt|contact|correo|courriel|tel|phone|call|fon|mobil|fax|card|karte|carte|tarjeta|visa|host|server|addr|ip)\W*\w*\W*$")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that long unbroken texts take no longer."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of the plain forms, in order."""
    found = [(0, start, end) for start, end in emails(text)]
    if NUMBER.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            if 13 <= m.end() - m.start() <= 37:
                digits = re.sub(r"[ -]", "", m.group())
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub(r"[^0-9]", "", m.group())) <= 15]
    return found


def features(kind: int, before: str, span: str, after: str) -> list[float]:
    """The format of a span and what stands next to it."""
    digits, groups = re.sub(r"[^0-9]", "", span), [len(g) for g in re.findall(r"[0-9]+", span)]
    return [float(x) for x in (
        kind, len(span), len(digits), len(groups), max(groups, default=0), min(groups, default=0), len(re.findall(r"[ ().-]", span)),
        kind == 2 and passes_luhn(digits), "@" in span, bool(HINTS.search(before[-24:])), before[-1:].isspace() or not before,
        after[:1].isspace(), max(map(int, re.findall(r"[0-9]{1,9}", span)), default=0) <= 255)]


def impossible(kind: int, span: str) -> bool:
    """Whether a loose span fails a check that its kind must pass."""
    digits, groups = re.sub(r"[^0-9]", "", span), re.findall(r"[0-9]+", span)
    if KINDS[kind] == "ip":
        return ":" not in span and (len(groups) != 4 or any(int(g) > 255 for g in groups))
    if KINDS[kind] == "card":
        return not (13 <= len(digits) <= 19 and passes_luhn(digits))
    return KINDS[kind] == "phone" and (not 7 <= len(digits) <= 15 or len(groups) < 2 or bool(DATE.fullmatch(span)))


def rewritten(kind: int, span: str) -> str | None:
    """A plain form as it is often written instead; None for addresses of machines."""
    digits = re.sub(r"[^0-9]", "", span)
    if KINDS[kind] == "email":
        name, host = span.split("@")
        return f"{name} (at) {host.replace('.', ' (dot) ')}" if len(span) % 2 else f"{name} [at] {host}"
    if KINDS[kind] == "card":
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if KINDS[kind] == "phone":  # without the country's number
        own = digits[-10:]
        return f"({own[:3]}) {own[3:6]}-{own[6:]}" if int(digits) % 2 else f"{own[:3]} {own[3:6]} {own[6:]}"
    return None


def loose_spans(text: str, plain: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, list[float]]]:
    """(kind's number, start, end, example, features) of everything that might be personal data.

    ``example`` is 1 for a rewritten plain form, 0 for a span that can't be
    personal data, and -1 for a span to be judged. Spans that touch a plain form are left out.
    """
    for kind, start, end in plain:
        other = rewritten(kind, text[start:end])
        if other and LOOSE[kind][1].fullmatch(other):
            yield kind, start, end, 1, features(kind, text[max(0, start - 24):start], other, text[end:end + 1])
    numbers = bool(NUMBER.search(text))
    for kind, (_, pattern) in enumerate(LOOSE):
        if not (numbers if kind else any(mark in text for mark in ("@", "(at)", "[at]", " dot "))):
            continue
        for m in pattern.finditer(text):
            if not any(m.start() < end and start < m.end() for _, start, end in plain):
                yield kind, m.start(), m.end(), -1 + impossible(kind, m.group()), \
                    features(kind, text[max(0, m.start() - 24):m.start()], m.group(), text[m.end():m.end() + 1])


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The strict and loose spans of each text, with a number for each row."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    loose = pa.struct([*span, ("example", pa.int32()), ("features", pa.list_(pa.float64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            strict, others = [], []
            for value in batch.column(1):
                text = value.as_py()
                plain = strict_spans(text)
                strict.append([dict(zip(("kind", "start", "end"), s)) for s in plain])
                others.append([dict(zip(("kind", "start", "end", "example", "features"), s)) for s in loose_spans(text, plain)])
            yield pa.RecordBatch.from_arrays([pa.array(range(row, row + batch.num_rows), pa.int64()), batch.column(0),
                                              pa.array(strict, pa.list_(span)), pa.array(others, pa.list_(loose))],
                                             names=["row", "doc_id", "strict", "loose"])
            row += batch.num_rows

    fields = "kind: int, start: int, end: int"
    return docs.select(qcol(key), text_of(text)).mapInArrow(
        find, f"row bigint, doc_id {docs.schema[key].dataType.simpleString()}, strict array<struct<{fields}>>, "
              f"loose array<struct<{fields}, example: int, features: array<double>>>")


def judged(spans: DataFrame, precision: float = PRECISION) -> DataFrame | None:
    """The loose spans that boosted trees take for personal data; None if one sort of examples is missing.

    The trees learn from all examples. The threshold is the lowest that reaches
    ``precision`` on all of them, where each half is judged by trees that learned
    from the other. Examples with the same features are taken together, with
    their number as weight.
    """
    half = F.pmod(F.xxhash64("row", "start", "example"), F.lit(2))
    examples = spans.filter("example >= 0").groupBy("features", "example", half.alias("half")).agg(F.count("*").cast("double").alias("n"))
    examples = written(spans.sparkSession, examples, "personal_examples").withColumn("x", array_to_vector("features"))
    if examples.select("half", "example").distinct().count() < 4:
        return None
    trees = GBTClassifier(featuresCol="x", labelCol="example", weightCol="n", maxIter=20, maxDepth=3, seed=42)
    chance = vector_to_array("probability")[1]
    judges = [trees.fit(examples.filter(F.col("half") != i)) for i in (0, 1)]
    tested = [judge.transform(examples.filter(F.col("half") == i)).select(chance.alias("p"), "n", (F.col("n") * F.col("example")).alias("right"))
              for i, judge in enumerate(judges)]
    # Equal chances stand or fall together.
    tested = tested[0].union(tested[1]).groupBy(F.lit(1).alias("all"), "p").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    tested = written(spans.sparkSession, tested, "personal_chances")
    reached = running_sums(tested, ["all"], "p", {"taken": "n", "found": "right"}, descending=True).filter(F.col("found") >= precision * F.col("taken"))
    least = reached.agg(F.min("p")).first()[0]
    if least is None:
        return None
    return trees.fit(examples).transform(spans.filter("example = -1").withColumn("x", array_to_vector("features"))).filter(chance >= least) \
        .select("row", "kind", "start", "end")


def _written_out(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in every whole text.

    One row per input row: ``doc_id``, how many plain forms of each kind it has
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of their
    list, and ``spans``, the list with those that the trees add, as
    ``kind:start:end`` in code points. Null and empty texts have none; repeated
    rows are read each; other columns are ignored.
    """
    found = written(docs.sparkSession, find_spans(docs, key, text), "personal_spans")
    added = judged(found.select("row", F.explode("loose").alias("s")).select("row", "s.*"))
    spans = F.col("strict")
    if added is not None:
        added = added.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
        found = found.join(added, "row", "left")
        spans = F.concat("strict", F.coalesce("added", F.slice("strict", 1, 0)))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written_out(F.col("strict")), 256).alias("base_sha256"), _written_out(spans).alias("spans"))
