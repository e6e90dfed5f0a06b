"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in expression over the text, so the filter is a
single narrow stage: no shuffle, no user function, and memory bounded by the
longest text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.expressions import WORD_GAP, let, shingle_hashes, words_of

WINDOW = 5

# Frequent function words, one or two lines per language: English, German, French, Spanish, Italian, Portuguese, Dutch,
# Swedish, Danish and Norwegian, Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian, Vietnamese.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "with", "on", "by", "are", "this",
    "der", "die", "das", "und", "in", "den", "von", "zu", "mit", "sich", "ist", "nicht", "ein", "eine", "auf",
    "de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "que", "pour", "dans", "qui", "par", "sur",
    "el", "los", "las", "y", "una", "por", "con", "para", "se", "del", "no", "es", "al", "lo",
    "di", "che", "e", "il", "della", "per", "non", "si", "sono", "gli",
    "o", "do", "da", "em", "um", "uma", "com", "os", "não", "mais",
    "het", "een", "van", "dat", "op", "te", "zijn", "voor", "niet", "met",
    "och", "att", "det", "som", "är", "av", "för", "till", "inte", "har",
    "og", "er", "til", "på", "ikke", "jeg", "at", "han", "med", "af",
    "i", "w", "na", "z", "nie", "że", "jest", "się", "od", "jak",
    "je", "v", "že", "s", "k", "ale", "jako", "podle", "byl", "pro",
    "și", "nu", "care", "cu", "din", "mai", "sau", "sunt", "pentru", "este",
    "az", "és", "hogy", "nem", "egy", "volt", "van", "csak", "meg", "mint",
    "ja", "on", "ei", "se", "että", "oli", "hän", "mutta", "kun", "ovat",
    "ve", "bir", "bu", "için", "ile", "olarak", "daha", "gibi", "çok", "olan",
    "yang", "dan", "di", "dengan", "untuk", "dari", "ini", "itu", "tidak", "pada",
    "là", "và", "của", "có", "không", "một", "những", "được", "cho", "trong",
)


@dataclass(frozen=True)
class Rule:
    """Reject a text where ``count``, in per cent of ``per``, is under ``low`` or over ``high``.

    Texts of fewer than ``min_words`` words pass.  Without ``per`` the count itself is compared.
    """

    name: str
    count: str
    per: str | None = None
    low: int | None = None
    high: int | None = None
    min_words: int = 0


RULES = (
    Rule("too_few_words", "n_words", low=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=20),
    Rule("word_length", "word_chars", "n_words", low=200, high=2000),
    Rule("symbols", "n_symbols", "n_words", high=15),
    Rule("shouting", "n_exclamations", "n_words", high=15),
    Rule("stop_words", "n_stop_words", "n_listed_script_words", low=2, min_words=40),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=50, min_words=40),
)
BASE_RULES = ("too_few_words", "repeated_passages")


def _characters(text: Column, wanted: str) -> Column:
    """How many characters of ``text`` are in ``wanted``."""
    return F.char_length(text) - F.char_length(F.translate(text, wanted, ""))


def _repeated_words(grams: Column) -> Column:
    """Words covered by windows that occur at least twice, from the window hashes in text order.

    Windows are sorted by hash, so equal ones stand together; texts without
    any repeat (most) stop after one hash-set pass.
    """
    pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.get(s, k)["h"].eqNullSafe(x["h"])

        return F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(
        let(let(pairs, positions), covered))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, as ``long`` columns.

    A null text counts as empty: every count is 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    out = out.withColumns({"_grams": shingle_hashes(F.col("_words"), WINDOW)})
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.translate(whole, " \t\n\x0b\f\r", "")),
        "n_symbols": _characters(whole, "#*$%&|<>"),
        "n_exclamations": _characters(whole, "!"),
        # the listed languages write mostly one byte a letter; a text of other script is not measured by their words
        "n_listed_script_words": F.when(2 * F.octet_length(whole) < 3 * F.char_length(whole), F.size("_words")).otherwise(0),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_grams")),
    }
    return out.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_words", "_lines", "_grams")


def breaks(rule: Rule) -> Column:
    """Whether a measured text breaks ``rule``; whole numbers are compared, so bounds are exact."""
    scale, base = (100, F.col(rule.per)) if rule.per else (1, F.lit(1))
    value, broken = F.col(rule.count) * scale, F.lit(False)
    if rule.low is not None:
        broken = broken | (value < base * rule.low)
    if rule.high is not None:
        broken = broken | (value > base * rule.high)
    return broken & (F.col("n_words") >= rule.min_words)


def any_broken(rules) -> Column:
    return reduce(lambda a, b: a | b, map(breaks, rules), F.lit(False))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    ``kept`` is true where no rule of the table is broken.  Empty and null
    texts have no words and fail; repeated rows are judged alike; other
    columns pass through, except that one named like an added column is replaced.
    """
    return measured(docs, text).withColumns({
        "base_failed": any_broken([r for r in RULES if r.name in BASE_RULES]), "kept": ~any_broken(rules)})
