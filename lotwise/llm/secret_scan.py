"""Secret scan over a trigram inverted index.

A regular expression can match only texts that hold certain literal pieces.
Each rule's pattern is turned into a Boolean query over three-letter pieces
(trigrams): a list of alternatives, each a set of trigrams that must all
occur.  The index holds, per trigram, the documents with it; intersecting
these postings leaves few candidates, and only they are searched with the
pattern.  A pattern without mandatory trigrams is searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.expressions import let

_parser = re._parser
GAP = "\0"
MAX_PATHS = 256


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a span; spans whose ``group`` is under ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A run of "[...]+" cut at a least length equals the same run found with "{least,}".
RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
)


def _paths(tree) -> list[str]:
    """The literal texts that a parsed pattern can produce, with GAP where anything may stand."""
    parts: list[list[str]] = []
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append([chr(arg)])
        elif name == "SUBPATTERN":
            parts.append(_paths(arg[-1]))
        elif name == "BRANCH":
            parts.append([x for branch in arg[1] for x in _paths(branch)])
        elif name == "IN" and len(arg) <= 8 and all(str(o) == "LITERAL" for o, _ in arg):
            parts.append([chr(c) for _, c in arg])
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and tuple(arg[:2]) == (0, 1):
            parts.append(["", *_paths(arg[2])])
        else:
            parts.append([GAP])
        sizes = 1
        for p in parts:
            sizes *= len(p)
        if sizes > MAX_PATHS:  # too many texts to list: this part is left open
            parts[-1] = [GAP]
    return ["".join(x) for x in product(*parts)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, lower-cased, one of which every matching text holds; empty: no such query."""
    clauses = {frozenset(run[i:i + 3].lower() for run in path.split(GAP) for i in range(len(run) - 2))
               for path in _paths(_parser.parse(pattern))}
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str], doc_id: str, text: str) -> DataFrame:
    """The inverted index for ``trigrams``: one row per trigram and document that holds it in either case."""
    wanted = F.array(*map(F.lit, trigrams))
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    return docs.select(F.col(doc_id).alias("doc"), F.explode(
        let(lowered, lambda low: F.filter(wanted, lambda t: F.contains(low, t)))).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc, kinds``: the rules whose Boolean query a document's trigrams satisfy."""
    held = postings.groupBy("doc").agg(F.collect_set("trigram").alias("held"))
    meets = [F.when(_any_of([F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(c))))) == len(c) for c in q]),
                    F.lit(kind)) for kind, q in queries.items()]
    return held.select("doc", F.array_compact(F.array(*meets)).alias("kinds")).where(F.size("kinds") > 0)


def _any_of(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of ``rule`` in code points, end exclusive.

    The text between matches comes from ``split`` and the matches from
    ``regexp_extract_all``; their lengths in turn give every position.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("held"))
    span = "struct<start:int,rank:int,end:int,kind:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["match"], F.lit(0))
        new = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["held"] >= max(rule.least, 1), F.array_append(state["spans"], new))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, empty, step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every document with ``secrets``: its spans ``(start, rank, end, kind)`` by start, then rule order.

    Matches of a rule are leftmost and do not overlap; those of different
    rules may.  Null and empty texts have no spans.  Rows with equal or null
    ids keep their own spans.  Returns ``doc_id, text, secrets``.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    if queries:
        postings = trigram_postings(docs, sorted({t for q in queries.values() for c in q for t in c}), doc_id, text)
        chosen = candidates(postings, queries).withColumnRenamed("doc", "candidate")
        rows = rows.join(chosen, F.col("doc").eqNullSafe(F.col("candidate")), "left")
    else:
        rows = rows.withColumn("kinds", none)
    no_span = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    parts = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        if rule.kind in queries:
            spans = F.when(F.array_contains(F.coalesce("kinds", none), rule.kind), spans).otherwise(no_span)
        parts.append(spans)
    return rows.select(F.col("doc").alias(doc_id), "text", F.sort_array(F.concat(*parts)).alias("secrets"))
