"""Quality rules as a ledger: every rule is evaluated once, policies come later.

``rule_ledger`` measures each text and stores one bit per rule that it fails.
A policy is a named, versioned set of rules. Applying one, comparing versions
and asking what each rule of a policy removes on its own are then bit
operations on the ledger and never read a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import SPACES, let, words


@dataclass(frozen=True)
class Rule:
    """A rule's bit is its place in RULES: append new rules, never reorder them."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        places = [rule.name for rule in RULES]
        return sum(1 << places.index(name) for name in self.rules)


RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_phrases", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words")),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("very_long_words", lambda: F.col("word_chars") > 25 * F.col("n_words")),
)
BASE_POLICY = Policy("base", 1, ("few_words", "repeated_phrases"))
PROSE_POLICY = Policy("prose", 1, tuple(rule.name for rule in RULES))


def _repeated_words(tokens: Column) -> Column:
    """Words that stand in some window of three words found at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the places of the
    repeated ones, sorted again, then say how many words they cover together.
    """

    def window(ws: Column) -> Column:
        hashed = F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i")),
        )
        return let(F.sort_array(hashed), repeated)

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, j: (x["h"] == F.get(ordered, j + 1)["h"]).eqNullSafe(True)
            | (x["h"] == F.get(ordered, j - 1)["h"]).eqNullSafe(True),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def covered(places: Column) -> Column:
        fresh = F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(tokens, window)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules use. A null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACES, "") != "")

    def counts(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _repeated_words(ws).alias("n_repeat_words"),
        )

    measured = F.struct(
        let(words(text), counts).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias(
            "lines"
        ),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    return docs.withColumn("_measured", measured).withColumns(
        {
            "n_words": F.col("_measured.words.n_words"),
            "word_chars": F.col("_measured.words.word_chars"),
            "n_symbols": F.col("_measured.n_symbols"),
            "n_lines": F.col("_measured.lines.n").cast("long"),
            "n_dup_lines": F.col("_measured.lines.again").cast("long"),
            "n_repeat_words": F.col("_measured.words.n_repeat_words"),
        }
    ).drop("_measured")


def rule_ledger(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the measurements and ``failed``, whose bit i is set if the text fails RULES[i].

    One row per row of ``docs``; a null doc_id stays null. ``keep`` names other
    columns to carry along.
    """
    measured = measure(docs.select("doc_id", "text", *keep)).drop("text")
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it removes.

    Rows are first counted per bit pattern, of which there are few.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r.name in policy.rules])
    each = patterns.select("failed", "n", F.inline(rules))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def keep_passing(docs: DataFrame, policy: Policy) -> DataFrame:
    """The rows of ``docs``, same columns, whose text passes the policy."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ledger = rule_ledger(docs.select("doc_id", "text", row), keep=["row"])
    return ledger.where(passes(policy)).select("row.*")
