"""Find personal data: fixed patterns, and spans that weak labelers agree on.

Candidates are spans of a known shape. Labelers vote on each: whether the value is valid, a list
of known beginnings and endings, the words before it, and its surroundings. No labeler
is always right, so expectation-maximisation estimates how reliable each is for each
kind from how they agree over the whole corpus, and with that how likely each pattern
of votes is to be personal data. A logistic model is trained on these probabilities and
decides about each span. Spans of the fixed patterns are always kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.quality import let
from panelcast.session import job_dir

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Possessive quantifiers and the looks behind keep long runs from being tried again at
# every character; they find what the plain patterns find.
_MAIL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Shapes of candidates beyond the fixed patterns.
WIDER = {
    "phone": r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|token|api[_-]?key)"
              r"\x20?[=:]\x20?\x22?[A-Za-z0-9+/_-]{12,}+)",
}
#: What a text needs for a pattern to match at all: a quick test, as most texts have none.
NEEDED = {
    PATTERNS["email"]: "@", PATTERNS["ip"]: "[0-9][.][0-9]", PATTERNS["card"]: "[0-9][\\x20-]?[0-9]",
    PATTERNS["phone"]: "[+][0-9]", WIDER["phone"]: "[0-9]{3}", WIDER["secret"]: "[0-9A-Z]{4}|[=:]",
}
#: Words that announce each kind, as found in the 24 characters before it.
ANNOUNCED = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write)\b", "ip": r"(?i)\b(?:ip|host|server|address)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|payment)\b", "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    "secret": r"(?i)\b(?:key|login|credentials|aws)\b",
}
#: Known beginnings or endings of real values.
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$", "ip": r"^(?:[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^(?:\+|\(?[2-9])", "secret": r"^AKIA|[0-9]",
}
LABELERS = ("valid", "known", "announced", "alone")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(
        F.try_to_number(d, F.lit("9")).cast("int") * (i % 2 + 1), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a valid value."""
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "secret":
        return n > 0
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``start``, ``end`` (characters, exclusive) and ``value``."""
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        return let(gaps, lambda gap: F.aggregate(
            F.transform(found, lambda v, i: F.struct(F.get(gap, i).alias("gap"), v.alias("value"))),
            F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda own, m: F.struct(
                (own["at"] + m["gap"] + F.length(m["value"])).alias("at"),
                F.concat(own["spans"], F.array(F.struct(
                    (own["at"] + m["gap"]).alias("start"),
                    (own["at"] + m["gap"] + F.length(m["value"])).alias("end"),
                    m["value"].alias("value")))).alias("spans")), lambda own: own["spans"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, empty).otherwise(place(found)))


def _voted(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """Candidates of one pattern with the labelers' votes as bits."""

    def vote(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        beside = F.concat(F.substring(before, -1, 1), F.lit(" "), F.substring(text, s["end"] + 1, F.lit(1)))
        votes = (holds(kind, s["value"]), s["value"].rlike(KNOWN[kind]), before.rlike(ANNOUNCED[kind]),
                 ~beside.rlike("[A-Za-z0-9]"))
        bits = sum((v.cast("int") * (1 << i) for i, v in enumerate(votes)), F.lit(0))
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        s["end"].alias("end"), F.lit(base).alias("base"), bits.alias("votes"))

    spans = F.when(text.rlike(NEEDED[pattern]), matches(text, pattern)).otherwise(F.array())
    return F.transform(F.filter(spans, lambda s: holds(kind, s["value"])) if base else spans, vote)


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``spans``: start, kind number, end, whether a fixed pattern, and votes."""
    text = F.col("text")
    found = [_voted(text, kind, pattern, base) for base, patterns in ((True, PATTERNS), (False, WIDER))
             for kind, pattern in patterns.items()]
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "id", F.sort_array(F.concat(*found)).alias("spans"))


def train(counts: dict[tuple[int, int], int], rounds: int = 50, steps: int = 300) -> dict[int, list[float]]:
    """For each kind the weights of a logistic model: one for each labeler, then a constant.

    ``counts`` tells how often each pattern of votes occurs for each kind, a table whose
    size depends on the number of labelers alone. Labelers are taken to err
    independently; at the start a span's probability is its share of votes.
    """
    n = len(LABELERS)
    models = {}
    for kind in sorted({k for k, _ in counts}):
        votes = {v: c for (k, v), c in counts.items() if k == kind}
        bits = {v: [v >> i & 1 for i in range(n)] for v in votes}
        true = {v: (sum(b) + 0.5) / (n + 1) for v, b in bits.items()}
        for _ in range(rounds):
            weight = [sum(c * (1 - true[v]) for v, c in votes.items()), sum(c * true[v] for v, c in votes.items())]
            # How often each labeler votes yes for spans that are not, and that are, personal data.
            yes = [[(sum(c * p * bits[v][i] for v, c in votes.items()
                         for p in [true[v] if side else 1 - true[v]]) + (2 if side else 1)) / (weight[side] + 3)
                    for i in range(n)] for side in (0, 1)]
            for v, b in bits.items():
                odds = math.log((weight[1] + 1) / (weight[0] + 1))
                odds += sum(math.log((yes[1][i] if b[i] else 1 - yes[1][i]) / (yes[0][i] if b[i] else 1 - yes[0][i]))
                            for i in range(n))
                true[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
        total, model = sum(votes.values()), [0.0] * (n + 1)
        for _ in range(steps):
            slope = [0.001 * w for w in model]
            for v, c in votes.items():
                x = [*bits[v], 1]
                error = 1 / (1 + math.exp(-sum(w * a for w, a in zip(model, x)))) - true[v]
                slope = [g + c / total * error * a for g, a in zip(slope, x)]
            model = [w - g for w, g in zip(model, slope)]
        models[kind] = model
    return models


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``: start, kind, end (characters from 0, exclusive) and ``base``.

    ``base`` marks spans of the fixed patterns: e-mail addresses, IPv4 addresses, card
    numbers that pass the Luhn test and international phone numbers. The others are
    candidates that the trained model takes for personal data; one that overlaps a base
    span is left out. Spans are ordered by start, then kind. Every document gives a row;
    null and empty texts have no spans. Other columns are left out.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "spans")
    candidates(docs, id_col, text_col).write.parquet(path)
    found = spark.read.parquet(path)
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    models = train({(r["kind"], r["votes"]): r["count"] for r in counts})
    yes = [(r["kind"], r["votes"]) for r in counts if _says(models[r["kind"]], r["votes"])]
    sure = F.array(*[F.lit(k * (1 << len(LABELERS)) + v) for k, v in yes]).cast("array<int>")
    base = F.filter("spans", lambda s: s["base"])
    spans = let(base, lambda kept: F.filter("spans", lambda s: s["base"] | (
        F.array_contains(sure, s["kind"] * (1 << len(LABELERS)) + s["votes"])
        & ~F.exists(kept, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))))
    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col("id").alias(id_col), F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"),
        s["base"].alias("base"))).alias("spans"))


def _says(model: list[float], votes: int) -> bool:
    return sum(w for i, w in enumerate(model[:-1]) if votes >> i & 1) + model[-1] > 0
