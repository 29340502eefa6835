"""Combinations of traits in which an outcome concentrates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import qcol
from tessera.sources import materialize, new_location


def _frequent_traits(df: DataFrame, cols: Sequence[str], total: int, min_percent: int) -> list[tuple[str, str]]:
    """Column and value of each trait that enough rows have, by column name: at most 100 / ``min_percent`` for a column."""
    traits = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), qcol(c).cast("string").alias("value")) for c in cols]))
    counts = df.select(traits).filter("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("n"))
    return sorted((r["name"], r["value"]) for r in counts.filter(F.col("n") * 100 >= total * min_percent).collect())


def risk_profiles(df: DataFrame, cols: Sequence[str], outcome: str, min_percent: int = 1) -> DataFrame:
    """Profiles of one to three traits whose rate of ``outcome`` exceeds that of every part of them.

    A trait is one value of one of ``cols``. One row per ``profile`` that at
    least ``min_percent`` of all rows have: ``n``, ``n_outcome``, ``rate``, and
    ``gain``, the distance to the highest rate among all rows and the smaller
    profiles within it. A profile is never more frequent than its parts, so
    only frequent traits are combined. Null values are no traits.
    """
    spark, total = df.sparkSession, df.count()
    traits = _frequent_traits(df, cols, total, min_percent)
    numbers = {trait: i for i, trait in enumerate(traits, 1)}  # 0 stands for no trait

    def number(col: str):
        pairs = [F.lit(x) for (name, value), i in numbers.items() if name == col for x in (value, i)]
        return F.create_map(*pairs)[qcol(col).cast("string")] if pairs else F.lit(None).cast("int")

    held = F.array_compact(F.array(*[number(c) for c in sorted(cols)], F.lit(None).cast("int")))
    none = F.array(F.lit(0))
    after = lambda at: F.slice("held", F.col(at) + 2, len(cols))
    rows = df.select(held.alias("held"), qcol(outcome).cast("int").alias("hit"))
    one = rows.select("held", "hit", F.posexplode("held").alias("i", "a"))
    # The second and third trait may be missing; place -1 in what follows is the missing one.
    two = one.select("held", "hit", "i", "a", F.posexplode(F.concat(none, after("i"))).alias("j", "b")).withColumn("j", F.col("i") + F.col("j"))
    three = two.select("hit", "a", "b", F.explode(F.when(F.col("b") == 0, none).otherwise(F.concat(none, after("j")))).alias("c"))
    counts = three.groupBy("a", "b", "c").agg(F.count("*").alias("n"), F.sum("hit").alias("n_outcome")) \
        .filter(F.col("n") * 100 >= total * min_percent)
    everyone = rows.agg(F.count("*").alias("n"), F.sum("hit").alias("n_outcome")).filter("n > 0") \
        .select(*[F.lit(0).alias(c) for c in "abc"], "n", "n_outcome")
    rates = materialize(spark, counts.unionByName(everyone).withColumn("rate", F.col("n_outcome") / F.col("n")), new_location(spark, "profile_rates"))

    part = lambda *of: F.struct(*[(F.col(c) if c else F.lit(0)).alias(name) for c, name in zip((*of, "", "", ""), "xyz")])
    parts = F.array(part(), part("a"), part("b"), part("c"), part("a", "b"), part("a", "c"), part("b", "c"))
    smaller = rates.filter("a > 0").select("a", "b", "c", F.explode(F.array_distinct(parts)).alias("p")).select("a", "b", "c", "p.*") \
        .filter("NOT (a = x AND b = y AND c = z)")
    bars = smaller.join(rates.select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("c").alias("z"), "rate"), ["x", "y", "z"]) \
        .groupBy("a", "b", "c").agg(F.max("rate").alias("bar"))
    names = F.array(*[F.lit(f"{name}={value}") for name, value in traits]) if traits else F.array().cast("array<string>")
    profile = F.concat_ws(" & ", *[F.get(names, F.col(c) - 1) for c in "abc"])
    return rates.join(bars, ["a", "b", "c"]).filter("rate > bar") \
        .select(profile.alias("profile"), "n", "n_outcome", "rate", (F.col("rate") - F.col("bar")).alias("gain"))
