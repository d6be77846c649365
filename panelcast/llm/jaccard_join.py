"""Link documents whose sets of word n-grams overlap, and group them.

The overlaps of all pairs are the product of the document-by-n-gram matrix with its
own transpose. The matrix is sparse and nearly all products are far below the wanted
similarity, so bounds that follow from the set sizes decide which blocks are ever
multiplied:

* a document can only link when enough of its n-grams occur in other documents;
* ordered from the rarest n-gram to the most frequent, two linked documents share an
  n-gram among the first ``size - bound + 1`` of each, so only documents joined by
  such an n-gram, directly or through others, meet in a block.

Within a block the overlap counts accumulate over slabs of columns, and pairs below
the similarity are dropped. No link is lost: every bound is a necessary condition.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.exchange import ask_corpus, total_count
from panelcast.llm.words import hash_words, roll, split_words
from panelcast.session import job_dir

#: Documents and n-grams that one side of a block product holds at most, about.
BLOCK_DOCS, BLOCK_GRAMS = 1024, 1 << 20
#: Columns that are multiplied at a time.
SLAB = 1024


def _gram_sets(texts: list, width: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z taken as a-z."""
    words, starts = split_words(texts)
    hashes = hash_words([w.lower() for w in words])
    rolled = roll(hashes, width)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            sets.append(roll(hashes[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _signatures(docs: DataFrame, width: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Size of every set and, where it can link at all, its digest, its n-grams that
    other documents have, and the rarest of these that every link must touch."""

    def ask(texts: list):
        sets = _gram_sets(texts, width)
        return np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)

    def use(ids: list, texts: list, counts: np.ndarray) -> dict:
        sets = _gram_sets(texts, width)
        keys = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        digests, shared_sets, rare = [], [], []
        for grams in sets:
            held = counts[np.searchsorted(keys, grams)]
            shared, n = grams[held > 1], len(grams)
            bound = -(-percent * n // 100)
            if n == 0 or len(shared) < bound:
                digests.append(None), shared_sets.append(None), rare.append(None)
                continue
            order = np.lexsort((shared, held[held > 1]))
            first = max(n - bound + 1 - (n - len(shared)), 0)
            digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            shared_sets.append(shared.tobytes())
            rare.append(shared[order[:first]].view(np.int64))
        return {"id": pa.array(ids, pa.int64()), "n_grams": [len(g) for g in sets],
                "digest": pa.array(digests, pa.binary()), "grams": pa.array(shared_sets, pa.binary()),
                "rare": pa.array(rare, pa.list_(pa.int64()))}

    return ask_corpus(docs, ask, total_count, use,
                      "id long, n_grams long, digest binary, grams binary, rare array<long>",
                      id_col, text_col, key_type=np.uint32)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right."""
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    columns = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for at in range(0, len(columns), SLAB):
        slab = columns[at:at + SLAB]
        sides = []
        for sets in (left, right):
            part = np.zeros((len(sets), len(slab)), dtype=np.float32)
            for i, grams in enumerate(sets):
                own = grams[np.searchsorted(grams, slab[0]):np.searchsorted(grams, slab[-1], "right")]
                where = np.searchsorted(slab, own)
                part[i, where[slab[where] == own]] = 1
            sides.append(part)
        counts += sides[0] @ sides[1].T
    return counts


def _linked(percent: int):
    """Links within one block: for each document a partner and the number of partners."""

    def link(table: pa.Table) -> pa.Table:
        rows = [table.filter(pa.compute.field("side") == s).sort_by("id") for s in (0, 1)]
        if table["row"][0] == table["col"][0]:
            rows[1] = rows[0]
        elif not (rows[0].num_rows and rows[1].num_rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "n_links")})
        sets = [[np.frombuffer(g.as_buffer(), dtype=np.uint64) for g in r["grams"]] for r in rows]
        ids, sizes, copies = ([r[c].to_numpy() for r in rows] for c in ("id", "n_grams", "copies"))
        shared = _overlaps(*sets).astype(np.int64)
        union = sizes[0][:, None] + sizes[1][None, :] - shared
        near = (100 * shared >= percent * union) & (ids[0][:, None] != ids[1][None, :])
        a, b, n_links = [], [], []
        sides = ((0, near), (1, near.T)) if rows[0] is not rows[1] else ((0, near),)
        for side, links in sides:
            some = np.flatnonzero(links.any(axis=1))
            a.append(ids[side][some])
            n_links.append(links[some].astype(np.int64) @ copies[1 - side])
        # A spanning forest says as much about groups as all links do.
        left = ~np.zeros(len(ids[0]), dtype=bool)
        tree_a, tree_b = [], []
        for i in range(len(ids[0])):
            if not left[i]:
                continue
            left[i], todo = False, [i]
            reached = np.zeros(len(ids[1]), dtype=bool)
            while todo:
                j = todo.pop()
                new = np.flatnonzero(near[j] & ~reached)
                reached[new] = True
                tree_a += [ids[0][j]] * len(new)
                tree_b += ids[1][new].tolist()
                if len(new):
                    onward = np.flatnonzero(near[:, new].any(axis=1) & left)
                    left[onward] = False
                    for k in onward.tolist():
                        tree_a.append(ids[0][k])
                        tree_b.append(ids[1][new[np.flatnonzero(near[k, new])[0]]])
                        todo.append(k)
        a = np.concatenate(a)
        return pa.table({
            "a": pa.array([*a.tolist(), *tree_a], pa.int64()),
            "b": pa.array([*a.tolist(), *tree_b], pa.int64()),
            "n_links": pa.array([*np.concatenate(n_links).tolist(), *[0] * len(tree_a)], pa.int64())})

    return link


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``width`` words, A-Z taken as a-z; a
    shorter text is one n-gram as a whole. Two documents link when
    ``100 * shared >= percent * union``. Null, empty and blank texts have an empty set
    and link with nothing.

    Returns ``id_col``, ``n_grams`` (set size), ``component_id`` (smallest id reachable
    over links, the document's own included) and ``n_links`` (documents it links with,
    copies included). Ids must be unique and not null. Other columns are left out.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "gram-sets")
    _signatures(docs, width, percent, id_col, text_col).write.parquet(path)
    signed = spark.read.parquet(path)

    classes = signed.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    rare = signed.join(classes, ["id", "digest"], "left_semi").select(
        "id", F.explode("rare").alias("gram"))
    first = rare.groupBy("gram").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    families = connected_components(
        rare.join(first, "gram").select(F.col("id").alias("a"), F.col("first").alias("b")))

    members = families.join(classes.select("id", "copies"), "id").join(
        signed.select("id", "n_grams", "grams"), "id")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).alias("blocks"))
    members = (members.join(sizes, "component")
               .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("component", F.least("own", "other").alias("row"),
                       F.greatest("own", "other").alias("col"),
                       (F.col("own") > F.col("other")).cast("int").alias("side"),
                       "id", "n_grams", "copies", "grams"))
    path = job_dir(spark, "gram-links")
    # Dealt anew, as the join leaves all blocks of a group in one task.
    members.repartition("component", "row", "col").groupBy("component", "row", "col").applyInArrow(
        _linked(percent), "a long, b long, n_links long").write.parquet(path)
    links = spark.read.parquet(path)

    groups = connected_components(links)
    partners = links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("partners"))
    classes = (classes.join(groups, "id", "left").join(partners, "id", "left")
               .select("digest", "copies", F.coalesce("component", "id").alias("component"),
                       F.coalesce("partners", F.lit(0)).alias("partners")))
    return signed.select("id", "n_grams", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_col), "n_grams", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.col("partners"), F.lit(0)).alias("n_links"))
