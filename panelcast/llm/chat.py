"""Chats as training windows of a bounded length, with a mask for the loss.

A window holds the system turn, some earlier turns as history and then new turns. Only
new assistant turns count for the loss, so each is learned once, however often it is
repeated as history.

Every turn is written as ``### role: text</turn>`` and a line break. In texts and roles
a backslash goes into each ``### ``, ``</turn>`` and backslash, so these strings only
ever mark turns, and dropping one backslash of each gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.quality import let

BEGIN, MIDDLE, END = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("### ", "#\\## "), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


#: Tokens of a turn's marks and role.
MARKS = 4


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks: near what common tokenizers make of a text."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def _part(turns: Column, first: Column, stop: Column) -> Column:
    return F.slice(turns, first + 1, F.greatest(stop - first, F.lit(0)))


def _total(turns: Column, field: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t[field])


def format_chats(turns: DataFrame, budget: int = 1024, history: int = 256, learn: str = "assistant") -> DataFrame:
    """Write each conversation as windows of at most ``budget`` tokens.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Prefix sums of the turns'
    tokens choose the windows: a window takes turns until the next one would exceed what
    the system turn and, from the second window on, the history leave of the budget. A
    leading turn of the role ``system`` opens every window. The latest earlier turns follow
    it, with at most ``history`` tokens together, or fewer where a long turn needs the room.
    Only a turn that doesn't fit beside the system turn exceeds the budget: it is kept whole
    in a window of its own.

    Returns a row for each window: ``conv_id``, ``window``, ``text``, ``loss`` (places of
    the new ``learn`` turns' texts, as characters from 0, end exclusive), ``n_repeated``
    (leading turns that earlier windows had) and ``n_tokens``. Turns are ordered by
    ``turn``, then role and text; a null turn comes first, null roles and texts are
    empty, and repeated rows are turns of their own. Other columns are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    written = escape(text)
    head = F.concat(F.lit(BEGIN), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(MIDDLE))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), text.alias("text"), head.alias("head"), written.alias("written"),
        (count_tokens(text) + MARKS).cast("long").alias("tokens")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    chats = chats.withColumn("n_system", (F.get("t", F.lit(0))["role"] == "system").cast("int"))
    chats = chats.withColumn("room", F.lit(budget) - _total(F.slice("t", F.lit(1), F.col("n_system")), "tokens"))

    # Prefix sums: tokens before each turn and, at the end, in all.
    before = F.aggregate("t", F.array(F.lit(0).cast("long")),
                         lambda sums, t: F.concat(sums, F.array(F.element_at(sums, -1) + t["tokens"])))
    chats = chats.withColumn("before", before).withColumn("n", F.size("t"))
    # A window starts where its end would lie beyond the room counted from the last start.
    first_new = F.col("n_system")
    starts = F.aggregate(
        F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: i >= first_new), F.array(F.lit(0)),
        lambda own, i: F.when(
            (F.get("before", i + 1) - F.get("before", F.greatest(F.element_at(own, -1), first_new))
             > F.col("room") - F.when(F.size(own) > 1, history).otherwise(0))
            & (i > F.greatest(F.element_at(own, -1), first_new)), F.concat(own, F.array(i))).otherwise(own))
    chats = chats.withColumn("starts", starts)

    def window(start: Column, number: Column) -> Column:
        stop = F.coalesce(F.get("starts", number + 1), "n")
        spare = F.greatest(F.lit(0), F.least(F.lit(history), F.col("room") - F.get("before", stop) + F.get("before", start)))
        # a turn has at least MARKS tokens, so no more than these can be repeated
        some = F.sequence(F.greatest(first_new, start - history // MARKS), start)
        recent = F.get(F.filter(some, lambda j: F.get("before", start) - F.get("before", j) <= spare), F.lit(0))
        later = let(recent, lambda at: F.struct(
            number.alias("window"), (first_new + start - at).alias("n_repeated"),
            F.concat(F.slice("t", F.lit(1), first_new), _part(F.col("t"), at, stop)).alias("t")))
        return F.when(number > 0, later).otherwise(F.struct(
            number.alias("window"), F.lit(0).alias("n_repeated"), _part(F.col("t"), F.lit(0), stop).alias("t")))

    windows = chats.select("conv_id", F.explode(F.transform("starts", window)).alias("w")).select("conv_id", "w.*")

    size = F.transform("t", lambda t: F.struct(
        F.length(t["head"]).alias("head"), F.length(t["written"]).alias("body"), t["role"].alias("role")))
    spans = F.aggregate(
        size, F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("loss")),
        lambda own, t: F.struct(
            (own["at"] + t["head"] + t["body"] + len(END)).alias("at"), (own["i"] + 1).alias("i"),
            F.when((own["i"] >= F.col("n_repeated")) & (t["role"] == learn), F.concat(own["loss"], F.array(F.struct(
                (own["at"] + t["head"]).alias("start"), (own["at"] + t["head"] + t["body"]).alias("end")))))
            .otherwise(own["loss"]).alias("loss")), lambda own: own["loss"])
    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["written"], F.lit(END))), "").alias("text"),
        spans.alias("loss"), "n_repeated", _total(F.col("t"), "tokens").alias("n_tokens"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted window, as an array of ``role`` and ``text``."""
    header = r"(?s)^### ((?:[^:\\]++|\\.)*+): "
    pieces = F.split(text, END, -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, header, 1)).alias("role"),
        unescape(F.regexp_replace(p, header, "")).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window, joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")


def summarize_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: one row for each conversation.

    ``conv_id``, ``n_turns`` and ``turns_sha256`` of all turns (role, line break, text,
    line break), ``loss_chars`` and ``loss_sha256`` of all text under the loss mask, and
    ``formatted_chars``.
    """
    turns = read_turns(F.col("text"))
    new = let(turns, lambda t: F.slice(t, F.col("n_repeated") + 1, F.size(t)))
    read = windows.select("conv_id", F.struct(
        "window", new.alias("new"), read_loss(F.col("text"), F.col("loss")).alias("loss"),
        F.length("text").alias("chars")).alias("w"))
    chats = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    turns = F.flatten(F.transform("w", lambda w: w["new"]))
    loss = F.array_join(F.transform("w", lambda w: w["loss"]), "")
    chats = chats.select("conv_id", turns.alias("turns"), loss.alias("loss"),
                         F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + w["chars"]).alias("chars"))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))
