"""How far the sources of a corpus differ in the terms they use.

Every pair of sources of a language is compared over all terms of that language. Most
terms occur in few sources, so the sum is first taken as if no source held any term, and
then corrected where sources do. The corrections come from a frequent-pattern tree: a
term's row lists the sources that hold it and how often, rows with a common beginning
share a path, and each node corrects the pairs it forms with its ancestors once for all
the terms that pass through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.words import portions
from panelcast.operators.relational import sized_broadcast
from panelcast.session import checkpoint

#: Maps ASCII capitals to small letters, and all other ASCII but small letters to blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Terms or tree nodes that a task holds at once, about.
HELD = 500_000

GROUP = ["lang", "source"]


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters in UTF-8, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(LETTERS).split() if text else []


def tally(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and documents ``docs``, in parts
    that add up; also one row with a null term for each group."""
    named = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                        F.col(text_col).alias("text"))

    def parts(found: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            words = [None, *n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array([source] * len(words)),
                 pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([0, *n.values()], pa.int64()), pa.array([0, *(docs[w] for w in n)], pa.int64())],
                names=[*GROUP, "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for part in portions(batch, "text"):
                for lang, source, text in zip(*(part[c].to_pylist() for c in (*GROUP, "text"))):
                    n, docs = found.setdefault((lang, source), (Counter(), Counter()))
                    words = terms(text)
                    n.update(words)
                    docs.update(set(words))
                if sum(len(n) for n, _ in found.values()) > HELD:
                    yield from parts(found)
                    found = {}
        yield from parts(found)

    return named.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def kept_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences of each term that enough documents of its language hold: in the source
    (``n``) and in the language (``lang_n``). ``first`` marks one row of each term."""
    one_term = Window.partitionBy("lang", "term")
    return (counted.repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("lang_docs", F.sum("docs").over(one_term))
            .filter(F.col("term").isNull() | (F.col("lang_docs") >= min_docs))
            .select("lang", "source", "term", "n", F.sum("n").over(one_term).alias("lang_n"),
                    (F.col("source") == F.min("source").over(one_term)).alias("first")))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share of all words in billionths, rounded down, plus 1."""
    parts = F.lit(10**9).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    size = (total + 2 * n_terms).cast("decimal(20,0)")
    return F.when(n_terms > 0, 1 + F.call_function("div", parts, size))


def gap(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class TermTree:
    """A frequent-pattern tree of term rows for the sources of one language.

    ``absent[i]`` is the share that source ``i`` gives a term it doesn't hold. Sources come
    in the same order in every row.
    """

    def __init__(self, absent: np.ndarray) -> None:
        self.absent = absent
        self.children: dict[tuple[int, int, int], int] = {}
        self.terms: list[int] = []
        self.shares: list[int] = []

    def insert(self, row: list[tuple[int, int, int]], times: int) -> None:
        """Add ``times`` terms whose row lists source, count and share."""
        node = -1
        for source, n, p in row:
            node = self.children.setdefault((node, source, n), len(self.terms))
            if node == len(self.terms):
                self.terms.append(0)
                self.shares.append(p)
            self.terms[node] += times

    def corrections(self) -> np.ndarray:
        """For each pair of sources, what the held terms add to the sum over absent ones."""
        k = len(self.absent)
        total = np.zeros((k, k), dtype=np.int64)
        if not self.terms:
            return total
        parent, source, _ = np.array(list(self.children)).T
        terms, p = np.array(self.terms), np.array(self.shares)
        none = _gaps(self.absent[:, None], self.absent[None, :])
        alone = np.zeros((k, k), dtype=np.int64)
        for other in range(k):  # as if no other source held the terms
            np.add.at(alone[:, other], source, terms * (_gaps(p, self.absent[other]) - none[source, other]))
        node, above = np.arange(len(terms)), parent
        while len(node := node[above >= 0]):
            above = above[above >= 0]
            a, b = source[node], source[above]
            both = (_gaps(p[node], p[above]) - _gaps(p[node], self.absent[b])
                    - _gaps(self.absent[a], p[above]) + none[a, b])
            np.add.at(total, (a, b), terms[node] * both)
            above = parent[above]
        return total + total.T + alone + alone.T


def pair_corrections(rows: DataFrame, absent: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and parts of ``more`` from ``rows(lang, row, times)``."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, TermTree] = {}

        def harvest() -> Iterator[pa.RecordBatch]:
            for lang, tree in trees.items():
                more, names = tree.corrections(), list(absent[lang])
                a, b = np.nonzero(more)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(a), "source": [names[i] for i in a], "item": [names[i] for i in b],
                    "more": more[a, b]})
            trees.clear()

        places = {lang: {name: i for i, name in enumerate(sources)} for lang, sources in absent.items()}
        for batch in batches:
            for lang, row, times in zip(*(batch[c].to_pylist() for c in ("lang", "row", "times"))):
                if lang not in trees:
                    trees[lang] = TermTree(np.array(list(absent[lang].values())))
                trees[lang].insert([(places[lang][x["source"]], x["n"], x["p"]) for x in row], times)
            if sum(len(tree.terms) for tree in trees.values()) > HELD:
                yield from harvest()
        yield from harvest()

    return rows.mapInArrow(grow, "lang string, source string, item string, more long")


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Only terms in at least ``min_docs`` documents of a language count. A source's smoothed
    share of a term is ``p = 1 + floor(10^9 * (n + 2) / (N + 2 V))``, with ``n`` its
    occurrences in the source, ``N`` those of all ``V`` terms; two shares are
    ``floor((p - q)^2 / (p + q))`` apart. All arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, which counts
    from 1 by falling value, then by item:

    * part ``pair``: each other source of the language, and the sum over all terms
    * part ``term``: the ``top`` terms that the source uses more than its language does

    Null languages, sources and texts count as empty. A language without such terms has
    pairs of value 0. Rows with equal ids are documents of their own; other columns are left
    out. The shares of absent terms, one number for each source of each language, travel to
    all tasks: the result holds a row for each pair of them, so there can't be many.
    """
    counts = checkpoint(kept_terms(tally(docs, lang_col, source_col, text_col), min_docs))
    one_lang = Window.partitionBy("lang")
    groups = checkpoint(
        counts.groupBy(*GROUP).agg(F.sum("n").alias("total"),
                                   F.count_if(F.col("first") & F.col("term").isNotNull()).alias("firsts"))
        .select(*GROUP, "total", F.sum("total").over(one_lang).alias("lang_total"),
                F.sum("firsts").over(one_lang).alias("n_terms"))
        .withColumn("absent", share(F.lit(0), F.col("total"), F.col("n_terms"))))
    held = counts.filter("term IS NOT NULL").join(sized_broadcast(groups), GROUP).select(
        *GROUP, "term", "n", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"))

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
        return rows.select(*GROUP, F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"),
                           F.row_number().over(order).alias("rank"))

    by_term = ranked("term", held.filter("p > q").withColumn("value", gap(F.col("p"), F.col("q")))
                     .withColumnRenamed("term", "item")).filter(F.col("rank") <= top)

    absent: dict[str, dict[str, int]] = {}
    for g in groups.filter("n_terms > 0").orderBy(*GROUP).collect():
        absent.setdefault(g["lang"], {})[g["source"]] = g["absent"]
    rows = (held.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "n", "p"))).alias("row"))
            .groupBy("lang", "row").agg(F.count("*").alias("times")))
    # rows that begin alike share paths of the tree
    more = (pair_corrections(rows.repartition("lang", F.slice("row", 1, 2)), absent)
            .groupBy(*GROUP, "item").agg(F.sum("more").alias("more")))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = (groups.join(other, "lang").filter("source != item").join(more, [*GROUP, "item"], "left")
             .withColumn("value", F.coalesce(F.col("n_terms") * gap(F.col("absent"), F.col("other_absent")), F.lit(0))
                         + F.coalesce("more", F.lit(0))))
    return ranked("pair", pairs).union(by_term)
