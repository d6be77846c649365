"""Quality rules: measure once, keep what failed as bits, decide by policy.

Rules only read measurements, so every document is measured once. The ledger keeps the
measurements and one bit for each failed rule; policies are sets of rules, and changing
one, or asking what a rule is worth, never touches the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import WORD

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated.
WINDOW = 8
#: Words of a stretch in which distinct words are counted: their share falls with length.
STRETCH = 500

#: Each rule holds for documents that fail it. New rules go to the end: places are bits.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 20,
    "repeats_itself": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 10 * F.col("word_chars"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    "shouting": lambda: 100 * F.col("n_exclamations") > 50 * F.col("n_words"),
    "same_words": lambda: 100 * F.col("n_distinct_words") < 10 * (
        F.least("n_words", F.lit(STRETCH)) * F.ceil(F.col("n_words") / STRETCH)),
    "odd_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
}

#: Policies by version: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeats_itself"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more among ``words``."""

    def covered(keys: Column) -> Column:
        by_key = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        again = let(by_key, lambda s: F.filter(s, lambda x, j: (x["k"] == F.get(s, j - 1)["k"])
                                               | (x["k"] == F.get(s, j + 1)["k"])))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(p, lambda at, j: F.least(
            F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))))


def _distinct_words(words: Column) -> Column:
    """Distinct words of each stretch, added up. The last stretch ends with the text and
    may overlap the one before, so that all are equally long."""
    last = F.greatest(F.size(words) - STRETCH, F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(
        F.array_distinct(F.slice(words, F.least(at, last) + 1, F.lit(STRETCH)))))


def measure(text: Column) -> Column:
    """All measurements of a text as one struct; a null text counts as empty."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: let(lines, lambda some: F.struct(
        F.size(words).cast("long").alias("n_words"),
        without(BLANKS).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"),
        F.size(some).cast("long").alias("n_lines"),
        (F.length(text) - without("!")).cast("long").alias("n_exclamations"),
        _distinct_words(words).cast("long").alias("n_distinct_words"))))


def _failed() -> Column:
    bits = F.lit(0).cast("long")
    for i, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and ``failed``, a bit for each rule that fails.

    Null and empty texts have no words and fail ``too_short``. Rows with equal ids are
    judged each on its own. Other columns are left out.
    """
    measured = docs.select(F.col(id_col), measure(F.coalesce(text_col, F.lit(""))).alias("_m"))
    return measured.select(id_col, "_m.*").withColumn("failed", _failed())


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that the policy doesn't reject."""
    measured = docs.select(F.struct("*").alias("_doc"), measure(F.coalesce(text_col, F.lit(""))).alias("_m"))
    judged = measured.select("_doc", "_m.*").withColumn("failed", _failed())
    return judged.filter(passes(policy)).select("_doc.*")


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy, the documents it rejects and those it alone rejects."""
    rejected = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                      for rule in POLICIES[policy]])
    return (rejected.withColumn("r", F.explode(rules)).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_by_it")))
