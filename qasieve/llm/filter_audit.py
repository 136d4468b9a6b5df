"""How quality filters overlap: what each removes in every order, and its fair share of all removals.

Removing documents is a game whose players are the filters.  A coalition of filters is worth the number of
documents that at least one of them removes.  Its Hart-Mas-Colell potential is

    P(S) = (worth(S) + sum of P(S without i) over i in S) / |S|

and the Shapley value of filter ``i`` is ``P(all) - P(all without i)``.  In an order of filters, a step
removes the worth of the filters up to it less the worth of those before it.

Filters are numbered, and a coalition is the number whose bits name its members.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qasieve.llm.common import text_or_empty

#: Letters of the filters that :func:`failed_filters` applies, in the order of their bits.
FILTERS = "ABCDE"


def failed_filters(text: Column) -> Column:
    """The coalition of filters A to D that a text fails.

    A: fewer than 200 words; B: fewer than half of the words are distinct; C: more than 3 % of the
    characters are in A-Z; D: it holds one of ``#$%&*|``.  Words are separated by ASCII white space.
    """
    # One array element carries the words, so that the text is split once for both of their counts.
    words = F.array(F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    counts = F.transform(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    few = F.transform(counts, lambda n: (n["all"] < 200).cast("int")
                      + (n["distinct"] * 100 < n["all"] * 50).cast("int") * 2)[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 3
    return few + capitals.cast("int") * 4 + text.rlike("[#$%&*|]").cast("int") * 8


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by the exact set of filters that they fail.

    Filter E removes a document whose text some smaller ``doc_id`` has, in any part.  Copies are found by
    the SHA-256 of the text and counted before they meet, so that no group of copies lands in one task.
    """
    text = text_or_empty()
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                         F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.sha2(text.cast("binary"), 256).alias("digest"), failed_filters(text).alias("failed"))
    kinds = ["digest", "part", "failed", "good", "toxic"]
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Rows that repeat an id aren't copies of a smaller one: the first id of a text keeps all its rows.
    repeated = rows.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("doc_id").isNotNull()
    texts = repeated.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unnumbered"))
    firsts = texts.groupBy("digest").agg(
        F.min("first.doc_id").alias("doc_id"), F.collect_list(F.struct(*kinds[1:], "n", "first", "unnumbered")).alias("k"))
    kept = F.col("k.unnumbered") + F.when(F.col("k.first.doc_id") == F.col("doc_id"), F.col("k.first.n")).otherwise(0)
    found = firsts.select("doc_id", F.explode("k").alias("k")).select("k.*", kept.alias("kept"))
    found = found.select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("kept").alias("n")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("kept")).alias("n")))).alias("x"))
    return found.groupBy("part", F.col("x.failed").alias("failed")).agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good")).alias("good"),
        F.sum(F.col("x.n") * F.col("toxic")).alias("toxic"))


def coalition_worths(failing: DataFrame, filters: int) -> DataFrame:
    """``(part, total, n, good, toxic)``: the last three list what each coalition removes, by its number."""
    coalitions = F.explode(F.sequence(F.lit(0), F.lit(2**filters - 1)))
    removed = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    worth = failing.withColumn("coalition", coalitions).groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(removed, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")])
    listed = F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic")))
    return worth.groupBy("part").agg(F.max("total").alias("total"), listed.alias("w")).select(
        "part", "total", *[F.col(f"w.{c}").alias(c) for c in ("n", "good", "toxic")])


def potentials(worth: Column, filters: int) -> Column:
    """``|S|! * P(S)`` for every coalition ``S`` by its number; the factor keeps the values whole."""
    def grown(known: Column, coalition: Column) -> Column:
        without = sum(F.when(coalition.bitwiseAND(F.lit(2**i)) != 0, F.get(known, coalition - 2**i)).otherwise(0)
                      for i in range(filters))
        own = F.element_at(F.array(*[F.lit(factorial(i)) for i in range(filters)]), F.bit_count(coalition))
        return F.concat(known, F.array(own * F.get(worth, coalition) + without))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2**filters - 1)), F.array(F.lit(0).cast("long")), grown)


def filter_orders(failing: DataFrame, letters: str = FILTERS) -> DataFrame:
    """What every filter removes at its step in every order of the filters, one row for each part, order and step.

    ``failing`` holds ``part, failed, n, good, toxic``.  Returns ``part, filter_order, step, total, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.  ``redundant`` counts documents that
    fail the filter but were removed earlier, ``unique_fails`` those that fail no other filter.  ``shapley``
    is the filter's Shapley value times the number of orders, which makes it whole.
    """
    size = len(letters)
    everyone = 2**size - 1
    worths = coalition_worths(failing, size).withColumn("potential", potentials(F.col("n"), size))
    steps = [(order, step + 1, sum(2**letters.index(x) for x in order[:step]), 2**letters.index(order[step]))
             for order in map("".join, permutations(letters)) for step in range(size)]
    plan = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(b).alias("before"),
                              F.lit(f).alias("own")) for o, s, b, f in steps])
    rows = worths.select("*", F.explode(plan).alias("s")).select("*", "s.*")

    def gain(column: str) -> Column:
        return F.get(column, F.col("before") + F.col("own")) - F.get(column, F.col("before"))

    removed = gain("n")
    return rows.select(
        "part", "filter_order", "step", "total",
        (F.col("total") - F.get("n", F.col("before") + F.col("own"))).alias("kept"), removed.alias("removed"),
        (F.get("n", "own") - removed).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", everyone - F.col("own"))).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - size * F.get("potential", everyone - F.col("own"))).alias("shapley"))


def audited_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`filter_orders` of the five text filters over ``docs (doc_id, text, lang)``, by language.

    ``labels (doc_id, quality, toxic)`` tells which of the removed documents were good or toxic; unlabelled
    ones are neither, and of repeated labels one that says so is enough.  Null texts and languages count as
    empty.  Repeated rows each count; they aren't copies of each other, since no id of them is smaller.
    Rows with a null id have no label and are no copies.  A table without rows has no parts, and so no result.
    """
    return filter_orders(failing_documents(docs, labels))
