"""Mixing sources of text to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget above the source's size is first
spent on complete epochs; what is left picks documents in the order of their
Efraimidis-Spirakis keys, which are exponential random numbers divided by the
document's quality weight, until the running total of words reaches the budget.
The first document that doesn't fit ends that order, and what then is left of the
budget goes to later, smaller documents. Documents are always taken whole; one
more is added at the end if the source then comes nearer to its target.

No source is sorted as a whole. Keys fall into ordered bins, the words per
source and bin are summed, and only the one bin of each source in which its
budget runs out is sorted. What that settles is one row per source, by which any
document can be told to be taken or not where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.storage import save
from attrition.llm.text import count_words

CYCLE_WEIGHTS = (5, 2, 1)
TOTAL_EPOCHS, MAX_EPOCHS = 1.5, 2.0
KEY_BINS = 1 << 12
FILLERS_PER_DOUBLING = 4


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: the share of characters that aren't digits or markup signs."""
    plain = F.char_length(F.regexp_replace(text, r"[0-9#*$%&|<>!]+", "")) 
    return F.greatest(F.coalesce(F.try_divide(plain, F.char_length(text)), F.lit(0.1)), F.lit(0.1))


def with_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` in words and ``draw``, which is larger the earlier a document is picked.

    ``draw`` is u ** (1 / weight) for a uniform u that depends on the seed, the
    doc_id and the text alone; its order is that of the exponential keys reversed.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    uniform = (bits + 0.5) / float(1 << 53)
    return docs.withColumns({"size": count_words(F.col("text")), "draw": F.pow(uniform, 1 / quality_weight(F.col("text")))})


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size): each source's budget in words.

    Sources in code-point order, null last, weigh 5, 2, 1 and again. They share
    TOTAL_EPOCHS times all words by weight. No target exceeds MAX_EPOCHS times
    its source; the excess goes to the others by weight. With sources ordered by
    how soon they fill up, one running sum finds the share at which that ends.
    There is one row per source, so the windows here stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(CYCLE_WEIGHTS)
    cap = F.col("source_size") * MAX_EPOCHS
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, CYCLE_WEIGHTS)), place)).withColumn("cap", cap)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    onward, everything = filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    earlier = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everything) * TOTAL_EPOCHS - earlier
    shared = weighed.withColumns({"share": left / F.sum("weight").over(onward), "place": F.row_number().over(filling)})
    unfilled = F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.struct("place", "share"))
    open_share = F.min(unfilled).over(everything)["share"]
    return shared.select(
        "source", "source_size", F.least("cap", F.coalesce(open_share * F.col("weight"), "cap")).alias("target")
    )


def same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def plan_sources(keys: DataFrame) -> DataFrame:
    """How to pick documents: one row per source, of (source, doc_id, size, draw) as a stored table.

    ``epochs`` complete rounds take every document; the last, partial one takes
    those whose place is up to ``cut`` and those listed in ``fillers``.
    """
    keys = with_places(keys)
    bins = save(keys.groupBy("source", "place.bin").agg(F.sum("size").alias("words")), "key-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs).select(
        F.col("source").alias("name"), "source_size", "target", "epochs",
        F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long").alias("budget"),
    )
    running = Window.partitionBy("source").orderBy("bin")
    reached = bins.withColumn("before", F.sum("words").over(running) - F.col("words"))
    # The last bin that begins within the budget is the one in which it runs out.
    last = reached.join(budgets, same("source", "name")).where("before <= budget")
    last = last.groupBy("name", "source_size", "target", "epochs", "budget").agg(F.max(F.struct("bin", "before")).alias("last"))
    last = save(last, "last-bins")

    # Equal rows have equal places, so a window over ranges takes or leaves them together.
    so_far = Window.partitionBy("source").orderBy("place")
    edge = keys.join(last, same("source", "name")).where("place.bin = last.bin")
    edge = edge.withColumn("words", F.col("last.before") + F.sum("size").over(so_far)).where("words <= budget")
    cuts = edge.groupBy("name").agg(F.max(F.struct("place", "words")).alias("edge")).withColumnRenamed("name", "cut_name")
    cut = last.join(cuts, same("name", "cut_name"), "left").drop("cut_name")
    # Where not even the last bin's first document fits, all places before that bin are taken.
    start = F.struct(F.col("last.bin").alias("bin"), F.lit(None).cast("double").alias("key"), F.lit(None).cast("long").alias("doc_id"))
    cut = cut.withColumns(
        {"cut": F.coalesce("edge.place", start), "left": F.col("budget") - F.coalesce("edge.words", "last.before")}
    ).drop("edge", "last", "budget")
    cut = save(cut, "source-cuts")

    # Candidates of every order of size, so that taking the largest first leaves next to nothing.
    later = keys.join(cut, same("source", "name")).where("place > cut and size between 1 and 2 * left")
    order = F.floor(F.log2("size") * FILLERS_PER_DOUBLING)
    best = later.groupBy("name", order.alias("order")).agg(F.min(F.struct("place", "size")).alias("best")).select("name", "best.*")
    best = save(best, "source-fillers").toDF("best_name", "best_place", "best_size")
    copies = later.join(best, same("name", "best_name") & (F.col("place").eqNullSafe(F.col("best_place"))))
    whole = copies.groupBy("name", "left", "place").agg(F.sum("size").alias("words"))
    found = whole.groupBy("name", "left").agg(F.sort_array(F.collect_list(F.struct("words", "place")), asc=False).alias("found"))
    none = F.filter("found", lambda f: F.lit(False))

    def take(state: Column, f: Column) -> Column:
        fits = f["words"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - f["words"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["taken"], F.array(f))).otherwise(state["taken"]).alias("taken"),
            F.when(fits, state["spare"]).otherwise(f).alias("spare"),  # the smallest that didn't fit
        )

    def finish(state: Column) -> Column:
        nearer = state["spare"]["words"] < 2 * state["left"]
        return F.when(nearer, F.concat(state["taken"], F.array(state["spare"]))).otherwise(state["taken"])

    start = F.struct("left", none.alias("taken"), F.get(none, F.lit(0)).alias("spare"))
    taken = F.aggregate("found", start, take, finish)
    fillers = found.select(F.col("name").alias("filler_name"), F.transform(taken, lambda f: f["place"]).alias("fillers"))
    return save(cut.join(fillers, same("name", "filler_name"), "left").drop("filler_name", "left"), "source-plan")


def with_places(docs: DataFrame) -> DataFrame:
    """Add ``place``, by which documents are picked in ascending order: bin of the key, key, doc_id."""
    late = 1 - F.col("draw")
    return docs.withColumn("place", F.struct(F.floor(late * KEY_BINS).cast("int").alias("bin"), late.alias("key"), F.col("doc_id").cast("long").alias("doc_id")))


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``taken`` (words, repeats counted) to every row.

    ``docs`` needs doc_id, source, size and draw (see ``with_keys``), ``plan`` comes
    from ``plan_sources`` over the same documents. A null source is a source of its
    own. Texts without words are taken 0 times. Equal rows are all taken or all
    left; reruns pick the same documents.
    """
    placed = with_places(docs).join(plan, same("source", "name"))
    extra = F.coalesce((F.col("place") <= F.col("cut")) | F.array_contains("fillers", F.col("place")), F.col("place") <= F.col("cut"))
    taken = (F.col("epochs") + extra.cast("int")) * F.col("size")
    return placed.withColumn("taken", taken.cast("long")).drop("name", "epochs", "cut", "fillers", "place", "draw")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as it is taken, same columns."""
    names = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    keyed = with_keys(docs.select("doc_id", "source", "text", row))
    mixed = mix_sources(keyed, plan_sources(save(keyed.select("doc_id", "source", "size", "draw"), "document-sizes")))
    copies = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    repeated = mixed.where("taken > 0").withColumn("copy", F.explode(copies))
    return repeated.select(*[F.col("row")[c].alias(c) for c in names])
