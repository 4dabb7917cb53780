"""Conversations from reply trees, formatted for training.

Messages point to the message they answer. Self-joins that double the distance
covered each time find every leaf's way to its root, so that even a thread of
many thousand replies takes a few rounds. The best-scored branches of each tree
are then written as one text each, with the spans that training should learn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import stored

END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree, leaf, position, node: the messages from root to leaf of each tree's best branches.

    ``messages`` has tree, node, parent and score. A message whose parent is
    null or missing is a root. Branches are ranked by the sum of their scores
    (null counts as 0), ties to the smaller leaf. Repeated nodes count once,
    rows without a node not at all. Replies that answer each other in a circle
    have no root and are left out. Columns beside these are ignored.
    """
    nodes = stored(messages.where("node is not null").groupBy("tree", "node").agg(
        F.min("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0)).cast("double")).alias("score")), "reply-nodes")
    same = lambda a, b: F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree"))
    jumps = [stored(nodes.alias("a").join(nodes.alias("b"), same("a", "b") & (F.col("a.parent") == F.col("b.node")))
                    .select("a.tree", "a.node", F.col("b.node").alias("up"), F.col("b.score").alias("gain")), "reply-jumps")]
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(jumps) <= 2 * largest and not jumps[-1].isEmpty():
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        jumps.append(stored(a.join(b, same("a", "b") & (F.col("a.up") == F.col("b.node"))).select(
            "a.tree", "a.node", "b.up", (F.col("a.gain") + F.col("b.gain")).alias("gain")), "reply-jumps"))
    leaves = nodes.alias("a").join(nodes.alias("b"), same("a", "b") & (F.col("a.node") == F.col("b.parent")), "left_anti")
    endless = jumps.pop().alias("b")  # longer than any tree: only circles reach as far
    leaves = leaves.join(endless, same("a", "b") & (F.col("a.node") == F.col("b.node")), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.col("node").alias("at"), "score")
    for jump in reversed(jumps):
        p, j = paths.alias("a"), jump.alias("b")
        paths = p.join(j, same("a", "b") & (F.col("a.at") == F.col("b.node")), "left").select(
            "a.tree", "a.leaf", F.coalesce("b.up", "a.at").alias("at"), (F.col("a.score") + F.coalesce("b.gain", F.lit(0))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = stored(paths.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree", "leaf", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("back")), "reply-leaves")
    for k, jump in enumerate(jumps):
        p, j = chosen.alias("a"), jump.alias("b")
        further = p.join(j, same("a", "b") & (F.col("a.node") == F.col("b.node"))).select("a.tree", "a.leaf", F.col("b.up").alias("node"), (F.col("a.back") + (1 << k)).alias("back"))
        chosen = stored(chosen.unionByName(further), "reply-paths")
    return chosen.select("tree", "leaf", (-F.col("back")).alias("position"), "node")


def escape(text: str) -> F.Column:
    """Keeps a text from holding a mark: one more backslash inside anything like <| or <\\|."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """chat, formatted, learned: one text per chat and the spans (start, length) of assistant texts in it.

    ``turns`` has chat, position, role and text. A turn reads
    ``<|role|>``, a line break, the text and ``<|end|>``. Null roles and texts
    count as empty. Turns at one position are ordered by role and text. A chat
    is one value, so it has to fit into a task's memory.
    """
    rows = turns.select("chat", "position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit("<|"), F.url_encode("role"), F.lit("|>\n"))
    rows = rows.select("*", head.alias("head"), escape("text").alias("body"))
    order = Window.partitionBy("chat").orderBy("position", "role", "text")
    size = F.length("head") + F.length("body") + len(END)
    rows = rows.select("chat", F.row_number().over(order).alias("n"), F.concat("head", "body", F.lit(END)).alias("turn"),
                       (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
                       F.length("body").cast("long").alias("length"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    chats = rows.groupBy("chat").agg(F.sort_array(F.collect_list(F.struct("n", "turn", "start", "length", "learned"))).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return chats.select("chat", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), learned.alias("learned"))


def read_chats(chats: DataFrame) -> DataFrame:
    """chat, turns (role, text) and learned_text, all read back from the formatted text and its spans."""
    parts = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda p: p != "")
    turn = lambda p: F.struct(F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>\n", 1)).alias("role"),
                              unescape(F.regexp_replace(p, r"^<\|[^|]*\|>\n", "")).alias("text"))
    spans = F.transform("learned", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("chat", F.transform(parts, turn).alias("turns"), F.array_join(spans, "").alias("learned_text"))
