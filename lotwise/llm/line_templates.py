"""Removal of boilerplate lines by line templates.

As in log parsing, lines that agree in their number of tokens and in some of
the tokens meet in a group.  Runs of digits are variable fields, and so is each
position where no token has the majority among the group's different lines.
Every line is in several groups, by different positions, so templates that
share a group with others or with ordinary lines have one of their own
elsewhere.  A template that recurs in enough documents is boilerplate, and is
dropped from all but the first of them.  Short lines and
templates also meet by chance, so they need more documents than a long line
that recurs word for word, which two documents are enough for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.expressions import let
from lotwise.llm.storage import passing_tables, stored

DEPTH = 3  # leading tokens that a group of long lines shares
LEAST_DOCUMENTS = 10  # that a short line or a template with variable fields recurs in
LONG_TOKENS = 8  # a line of as many tokens that recurs word for word is no chance
LONG_DOCUMENTS = 2
BRIEF_TOKENS, BRIEF_DOCUMENTS = 2, 50  # lines of so few tokens recur by chance far more often
MIDDLE_TOKENS = 16  # shorter lines also meet by two of their quarters, as one is only a few tokens
LEAST_FIXED = 3  # tokens of a template with variable fields
# Share of a line's tokens that a template must fix and the line must have, and different lines that show what varies.
LONG_PERCENT, LONG_WORDINGS = 75, 2
SHORT_PERCENT, SHORT_WORDINGS = 60, 4
# Groups and templates up to so many rows are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def template_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``row, doc, line, whole, own, tokens``: lines with a token, in ``own`` with digits masked.

    ``row`` tells rows apart by id and text, ``line`` is the position in the
    text, and tokens are separated by spaces.
    """
    tokens = F.char_length("whole") - F.char_length(F.replace("whole", F.lit(" "), F.lit(""))) + 1
    return (docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
            .select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "whole"))
            .withColumn("whole", F.trim("whole")).withColumn("tokens", tokens).where(F.col("whole") != "")
            .withColumn("own", F.regexp_replace("whole", "[0-9]+", "0")))


def line_groups(own: Column, tokens: Column) -> Column:
    """Hashes of the groups that a line is in.

    A long line is in those of its leading tokens and of each quarter, a short
    one in those of each token and of all tokens but one.
    """
    def long(words: Column, pairs: bool) -> Column:
        cuts = [F.floor(tokens * q / 4).cast("int") for q in range(5)]
        quarters = [F.slice(words, cuts[q] + 1, cuts[q + 1] - cuts[q]) for q in range(4)]
        both = [F.xxhash64(tokens, F.lit(f"{a} {b}"), quarters[a], quarters[b]) for a in range(4) for b in range(a + 1, 4)]
        return F.array(F.xxhash64(tokens, F.slice(words, 1, DEPTH)), *[F.xxhash64(tokens, F.lit(q), quarters[q]) for q in range(4)],
                       *(both if pairs else []))

    def short(words: Column) -> Column:
        return F.concat(F.transform(words, lambda t, i: F.xxhash64(tokens, i, t)),
                        F.transform(words, lambda t, i: F.xxhash64(tokens, -1 - i, F.slice(words, 1, i), F.slice(words, i + 2, tokens))))

    return let(F.split(own, " "), lambda words: F.when(tokens >= MIDDLE_TOKENS, long(words, False)).when(tokens >= LONG_TOKENS, long(words, True))
               .when(tokens > LEAST_FIXED, short(words)).otherwise(F.array().cast("array<bigint>")))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _likeness() -> Column:
    return F.when(F.col("tokens") >= LONG_TOKENS, LONG_PERCENT).otherwise(SHORT_PERCENT)


def general_templates(keyed: DataFrame, least_documents: int, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``group, fixed, general``: per busy group the majority token of each position, none where it is variable.

    A group is busy when enough lines of different wording meet there.  Each
    wording counts once, however often it recurs.  Groups with the same
    template have the same ``general``.
    """
    busy = (keyed.select(F.explode("groups").alias("group"), "template").groupBy("group")
            .agg(F.count(F.lit(1)).alias("all"), F.min("template").alias("low"), F.max("template").alias("high"))
            .where((F.col("all") >= least_documents) & (F.col("low") < F.col("high"))).select("group"))
    different = (keyed.select(F.explode("groups").alias("group"), "tokens", "own").join(_small(store(busy, "busy-groups")), "group")
                 .distinct())
    places = (different.select("group", "tokens", F.posexplode(F.split("own", " ")).alias("place", "token"))
              .groupBy("group", "tokens", "place", "token").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("group", "tokens", "place").agg(F.sum("n").alias("wordings"), F.max(F.struct("n", "token")).alias("top"))
              .where((F.col("top.n") * 2 > F.col("wordings"))
                     & (F.col("wordings") >= F.when(F.col("tokens") >= LONG_TOKENS, LONG_WORDINGS).otherwise(SHORT_WORDINGS))))
    fixed = places.groupBy("group", "tokens").agg(F.array_sort(F.collect_list(F.struct("place", "top.token"))).alias("fixed"))
    return (fixed.where((F.size("fixed") >= LEAST_FIXED) & (F.size("fixed") * 100 >= F.col("tokens") * _likeness()))
            .select("group", F.map_from_entries("fixed").alias("fixed"), F.xxhash64("tokens", "fixed").alias("general")))


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         least_documents: int = LEAST_DOCUMENTS, long_documents: int = LONG_DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; adds ``n_lines`` and ``n_dropped``.

    A template that at least ``least_documents`` different ids have stays only
    in the smallest of them, and so does a line of ``LONG_TOKENS`` tokens or more
    that ``long_documents`` have word for word.  Lines of one or two tokens need
    ``BRIEF_DOCUMENTS``.  Names that begin with ``_`` are reserved.  Null texts stay null; rows with a
    null id are neither counted nor changed; repeated rows are changed alike.
    Other columns pass through.
    """
    lines = template_lines(docs, doc_id, text)
    long = F.col("tokens") >= LONG_TOKENS
    fields = F.contains("own", F.lit("0"))  # masked digits
    with passing_tables(docs.sparkSession) as passing:
        keyed = passing(lines.select("row", "doc", "line", "tokens", "own", F.xxhash64("own").alias("template"),
                                    line_groups(F.col("own"), F.col("tokens")).alias("groups"),
                                    F.when(long & fields, F.xxhash64("whole", F.lit("="))).alias("exact"),
                                    F.when(long & ~fields, long_documents).when(F.col("tokens") <= BRIEF_TOKENS, F.greatest(F.lit(least_documents), F.lit(BRIEF_DOCUMENTS)))
                                    .otherwise(least_documents).alias("least")), "lines")
        general = _small(passing(general_templates(keyed, least_documents, passing), "templates"))
        agree = F.aggregate(F.transform(F.split("own", " "), lambda t, i: F.when(F.element_at("fixed", i) == t, 1).otherwise(0)),
                            F.lit(0), lambda a, b: a + b)
        merged = (keyed.select("row", "doc", "line", "tokens", "own", F.explode("groups").alias("group")).join(general, "group")
                  .where((agree >= LEAST_FIXED) & (agree * 100 >= F.col("tokens") * _likeness()))
                  .select("row", "doc", "line", F.col("general").alias("template"), F.lit(least_documents).alias("least")))
        exact = keyed.where("exact is not null").select("row", "doc", "line", F.col("exact").alias("template"), F.lit(long_documents).alias("least"))
        every = keyed.select("row", "doc", "line", "template", "least").union(exact).union(merged)
        every = stored(every, "line-templates")
    return _without_recurring(docs, every, doc_id, text)


def drop_repeated_long_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``drop_recurring_lines``, but only for long lines that recur word for word."""
    lines = template_lines(docs, doc_id, text).where(F.col("tokens") >= LONG_TOKENS)
    every = lines.select("row", "doc", "line", F.xxhash64("whole").alias("template"), F.lit(LONG_DOCUMENTS).alias("least"))
    return _without_recurring(docs, stored(every, "long-lines"), doc_id, text)


def _without_recurring(docs: DataFrame, every: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` without the lines of ``every`` whose template ``least`` documents have, except in the first of these."""
    recurring = (every.groupBy("template").agg(F.countDistinct("doc").alias("documents"), F.min("doc").alias("first"), F.min("least").alias("least"))
                 .where("documents >= least").select("template", "first"))
    dropped = (every.join(recurring, "template").where("doc > first").groupBy(F.col("row").alias("_dropped_row"))
               .agg(F.collect_set("line").alias("_dropped")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    return (docs.drop("n_lines", "n_dropped").withColumn("_row", F.xxhash64(doc_id, text))
            .join(dropped, F.col("_row") == F.col("_dropped_row"), "left")
            .withColumn("_lines", F.split(text, "\n"))
            .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(
                F.array_join(let(F.col("_lines"), lambda whole: F.transform(kept, lambda i: F.get(whole, i))), "\n")))
            .withColumns({"n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
                          "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")})
            .drop("_row", "_dropped_row", "_dropped", "_lines"))
