"""Reply trees turned into chat texts for training, one text for each chosen branch.

A reply names the message it answers. Iterative self-joins trace every leaf back to its root; each
join doubles how far the known ancestors reach, so long threads need few of them. Branches of a tree
are ranked by their mean score, and the best ones are written as conversations.

In a text, every turn stands between marks. Where a message itself holds something that reads like a
mark, a backslash is put into it, and taken out again by `read_chats`.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.storage import map_batches, stored

#: What stands before and after the text of a turn; other roles are named in their mark.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
OTHER = ("<<SYS>>{}\n", "\n<</SYS>>")
CONTROL = r"(?:/?INST\]|/?s>|</?SYS>>)"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?) </s>|<<SYS>>(?P<role>[^\n]*)\n(?P<other>.*?)\n<</SYS>>", re.DOTALL)


def escape(text: str) -> str:
    """One more backslash in everything that reads like a mark, escaped or not."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the assistant's words stand in it."""
    parts, at, loss = [], 0, []
    for role, text in turns:
        before, after = MARKS.get(role) or (OTHER[0].format(escape(role.replace("\n", " "))), OTHER[1])
        body = escape(text)
        parts += [before, body, after]
        if role == "assistant":
            loss.append((at + len(before), at + len(before) + len(body)))
        at += len(before) + len(body) + len(after)
    return "".join(parts), loss


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The roles and messages of a text by `format_turns`."""
    return [(unescape(m["role"]), unescape(m["other"])) if m["role"] is not None else (m.lastgroup, unescape(m[m.lastgroup])) for m in TURN.finditer(text)]


def branches(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf to its root: `leaf`, `id` and `distance` from the leaf."""
    links = messages.select("id", "parent")
    step = stored(links.join(messages.select(F.col("id").alias("parent")), "parent").select("id", F.col("parent").alias("above")), "replies")
    leaves = messages.join(step.select(F.col("above").alias("id")).distinct(), "id", "left_anti")
    paths, reach = stored(leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("distance")), "branches"), 1
    while not step.isEmpty():
        further = paths.join(step, "id").select("leaf", F.col("above").alias("id"), (F.col("distance") + reach).alias("distance"))
        paths = stored(paths.unionByName(further), "branches")
        step = stored(step.join(step.select(F.col("id").alias("above"), F.col("above").alias("next")), "above").select("id", F.col("next").alias("above")), "replies")
        reach *= 2
    return paths


def format_chats(messages: DataFrame, best: int = 1) -> DataFrame:
    """The `best` branches of every reply tree as chat texts.

    `messages` has tree, id, parent (null for a root), role, text and score; ids are distinct over all
    trees, and replies form no circle. A message whose parent is missing is a root. Returns tree, leaf,
    n_turns, text and `loss`, the places of the assistant's words in code points. Null roles and texts
    count as empty and null scores as 0; of equal scores the smaller leaf comes first.
    """
    paths = branches(messages).join(messages.select("id", "tree", "role", "text", "score"), "id")
    turn = F.struct((-F.col("distance")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = paths.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    ranked = ranked.withColumn("rank", F.expr("row_number() over (partition by tree order by score desc, leaf)")).where(F.col("rank") <= best)
    turns = paths.join(ranked.select("leaf"), "leaf").groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batch):
        made = [format_turns([(x["role"], x["text"]) for x in turns]) for turns in batch.column(2).to_pylist()]
        places = pa.array([[{"start": a, "end": b} for a, b in loss] for _, loss in made], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        sizes = pa.array([len(x) for x in batch.column(2)], pa.int64())
        return {"tree": batch.column(0), "leaf": batch.column(1), "n_turns": sizes, "text": pa.array([text for text, _ in made], pa.string()), "loss": places}

    kinds = dict(turns.dtypes)
    return map_batches(turns, run, f"tree {kinds['tree']}, leaf {kinds['leaf']}, n_turns long, text string, loss array<struct<start:int,end:int>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """Turns and learned words read back from the texts of `format_chats`.

    Returns tree, `turns` (role, text), `learned` (the text under the loss mask) and formatted_chars.
    """

    def run(batch):
        texts, masks = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        turns = pa.array([[{"role": r, "text": t} for r, t in parse_turns(x)] for x in texts], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        learned = pa.array(["".join(unescape(x[m["start"] : m["end"]]) for m in mask) for x, mask in zip(texts, masks, strict=True)], pa.string())
        return {"tree": batch.column(0), "turns": turns, "learned": learned, "formatted_chars": pa.array(map(len, texts), pa.int64())}

    kind = dict(chats.dtypes)["tree"]
    return map_batches(chats.select("tree", "text", "loss"), run, f"tree {kind}, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")
