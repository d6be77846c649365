"""Menu text models: topics and embeddings of the distinct daily menus.

Both models are fitted on the distinct menu texts, not on canteen days: many
canteens of a town share one menu, so this is the smaller table, and results
are joined back to canteen days on the text itself (never on the date, which
would lose repeated menus).
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.relational import attach_scalars
from panelcast.plans import etl
from panelcast.session import checkpoint


# Menu texts that one task reads when vectors are trained; more texts make more tasks.
TEXTS_PER_TASK = 50_000
# The same for topics, which take far longer per text.
TOPIC_TEXTS_PER_TASK = 500


def canteen_day_menus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canteen days with the cleaned menu text of their town and day."""
    panel = etl.canteen_day_panel(spark, source_dir).select("entity", "date")
    towns = etl.canteen_geography(spark, source_dir).select("entity", "town")
    menus = etl.daily_menu_text(spark, source_dir).withColumnRenamed("menu_date", "date")
    return panel.join(towns, ["entity"]).join(menus, ["town", "date"]).filter(
        F.col("menu_text").isNotNull() & (F.length("menu_text") > 0))


def _distinct_texts(days: DataFrame) -> DataFrame:
    return checkpoint(days.select("menu_text").distinct().withColumn("tokens", F.split("menu_text", " ")))


def menu_topics(spark: SparkSession, source_dir: str, k: int = 10, passes: int = 20, top_terms: int = 10,
                seed: int = 1) -> DataFrame:
    """Per canteen day: the weights of ``k`` topics fitted on the distinct menus
    (terms in 5-95% of them), the dominant topic and its top terms, and the top
    terms of every topic in topic order. Each of the ``passes`` reads every distinct menu."""
    days = canteen_day_menus(spark, source_dir)
    texts = _distinct_texts(days)
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", minDF=0.05, maxDF=0.95).fit(texts)
    counted = checkpoint(cv.transform(texts).repartition(texts.count() // TOPIC_TEXTS_PER_TASK + 1))
    lda = LDA(k=k, maxIter=passes, seed=seed, featuresCol="counts", optimizer="online", subsamplingRate=1.0,
              optimizeDocConcentration=False).fit(counted)
    vocab = cv.vocabulary
    terms = lda.describeTopics(top_terms).select(
        "topic", F.transform("termIndices", lambda i: F.element_at(F.array(*[F.lit(v) for v in vocab]), i + 1))
        .alias("top_terms"))
    weights = lda.transform(counted).select("menu_text", vector_to_array("topicDistribution").alias("topic_weights"))
    dominant = F.array_position("topic_weights", F.array_max("topic_weights")) - 1
    weights = weights.withColumn("topic", dominant.cast("int"))
    listed = terms.groupBy().agg(F.transform(F.sort_array(F.collect_list(F.struct("topic", "top_terms"))),
                                             lambda t: t["top_terms"]).alias("topic_terms"))
    out = attach_scalars(days.join(weights, ["menu_text"]).join(F.broadcast(terms), ["topic"], "left"), listed)
    return out.select("entity", "date", "topic_weights", F.col("topic").alias("dominant_topic"),
                      F.col("top_terms").alias("dominant_terms"), "topic_terms")


def menu_embeddings(spark: SparkSession, source_dir: str, size: int = 64, window: int = 2, epochs: int = 50,
                    seed: int = 1) -> DataFrame:
    """Per canteen day: the ``size``-wide vector of its menu text (mean of the
    text's word vectors, learned on the distinct menus)."""
    days = canteen_day_menus(spark, source_dir)
    texts = _distinct_texts(days)
    parts = texts.count() // TEXTS_PER_TASK + 1
    w2v = Word2Vec(numPartitions=parts, vectorSize=size, windowSize=window, maxIter=epochs, seed=seed, minCount=1,
                   inputCol="tokens", outputCol="vec").fit(texts)
    vecs = w2v.transform(texts).select("menu_text", vector_to_array("vec").alias("embedding"))
    return days.join(vecs, ["menu_text"]).select("entity", "date", "menu_text", "embedding")
