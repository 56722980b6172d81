"""Finding secrets in texts over a trigram index.

Each rule is a regular expression. From it follows which three-letter strings a
match must hold, as an AND of ORs (``trigram_query``). An inverted index maps
those trigrams to the texts that hold them. Intersecting its postings leaves
few texts per rule, and only those are matched against the expression. A rule
that no trigram is mandatory for is matched against every text.

The index holds no other trigrams, so its size is bounded by the number of
texts times the number of trigrams in the rules. Every step is a DataFrame
operation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.storage import save
from attrition.llm.text import let

# re's own parser; it tells apart literals, classes, branches and repeats.
_parse = re._parser.parse
_MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """``group`` of a match must have ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _strings(node) -> set[str] | None:
    """All strings that a parsed part can match, or None if there are too many to list."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        once = _joined(value[2])
        return None if once is None else once | {""}
    return None


def _joined(sequence) -> set[str] | None:
    found = {""}
    for node in sequence:
        more = _strings(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What every match must hold, in lower case: all clauses, each by one of its trigram lists.

    Empty if no trigram is mandatory.
    """
    clauses, run = [], {""}

    def close():
        if all(len(s) >= 3 for s in run):
            clauses.append(sorted(sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in run))

    for node in _parse(pattern):
        more = _strings(node)
        if more is None or "" in more or len(run) * len(more) > _MOST_STRINGS:
            close()
            run = {""} if more is None or "" in more else more
        else:
            run = {a + b for a, b in product(run, more)}
    close()
    return clauses


def build_index(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Postings (trigram, row_key) of the trigrams that the rules ask for; ``docs`` has row_key and text."""
    wanted = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for way in clause for t in way})
    lowered = docs.select("row_key", F.lower("text").alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in wanted]).cast("array<string>")
    return lowered.select("row_key", F.explode(F.array_compact(held)).alias("trigram")).select("trigram", "row_key")


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(row_key, kinds): per text the rules whose trigram query its postings satisfy."""

    def holds(query) -> Column:
        ways = [[F.size(F.array_except(F.array(*map(F.lit, way)), "held")) == 0 for way in clause] for clause in query]
        return reduce(lambda a, b: a & b, [reduce(lambda a, b: a | b, way) for way in ways])

    by_text = index.groupBy("row_key").agg(F.collect_set("trigram").alias("held"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items() if q]))
    return by_text.select("row_key", kinds.cast("array<string>").alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, place: int, rule: SecretRule) -> Column:
    """The rule's matches as (start, place, end), in code points, end exclusive.

    What lies between the matches, and their own lengths, add up to where they are.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        whole.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("key"),
    )
    kind = "struct<at:int,found:array<struct<start:int,place:int,end:int>>>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end")))
        found = F.when(F.char_length(x["key"]) >= rule.least, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found")).cast(kind)

    begin = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind)
    return F.when(F.rlike(text, pattern), F.aggregate(measured, begin, step)["found"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and ``found``, the sorted spans (start, place of the rule in ``rules``, end) of each text.

    One row per row of ``docs``. Null and empty texts have no spans. Matches of
    one rule never overlap each other; those of different rules may.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    index = save(build_index(keyed, rules), "trigram-index")
    hits = save(candidates(index, rules), "secret-candidates").withColumnRenamed("row_key", "hit_key")
    joined = keyed.join(hits, keyed["row_key"] == hits["hit_key"], "left")
    parts = []
    for place, rule in enumerate(rules):
        spans = _spans(F.col("text"), place, rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        parts.append(F.coalesce(spans, F.array().cast("array<struct<start:int,place:int,end:int>>")))
    return joined.select("doc_id", F.sort_array(F.concat(*parts)).alias("found"))


def describe(found: Column, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")


def summarize(secrets: DataFrame) -> DataFrame:
    """Per text the number of base findings, a digest of them, and all spans as text."""

    def number(found: Column, place: int) -> Column:
        return F.size(F.filter(found, lambda s: s["place"] == place)).cast("long")

    def digest(found: Column) -> Column:
        base = F.filter(found, lambda s: s["place"] < len(BASE_RULES))
        counts = [number(found, i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)]
        return F.struct(*counts, F.sha2(describe(base), 256).alias("base_sha256"), describe(found).alias("spans"))

    return secrets.select("doc_id", let(F.col("found"), digest).alias("digest")).select("doc_id", "digest.*")
