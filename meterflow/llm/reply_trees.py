"""Training conversations from reply trees: every root-to-leaf path, or the best ones, as one text each.

A message answers its parent, and several may answer the same one. Each message
first learns its ancestors 1, 2, 4, ... steps up, by joining the table with
itself; from these, every leaf collects its whole path in as few joins. Paths are
ranked by the sum of their messages' scores, and each chosen one is written with
turn markers. Control strings inside texts are escaped, so that no text can pose
as a marker, and the escape can be undone.

The loss mask lists where the trained (assistant) texts stand. A text that
several paths share is trained in the best of them only.

Odd input: a null text or role is written as an empty one; a null score counts 0.
Messages without a tree id form one tree. A parent that is missing, or does not
come before its reply (ids rise with time), is ignored: the message starts a path.
Rows that share tree and id count once. An empty table gives no rows. Extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
# Control strings of common chat templates (this one's among them), after their first character.
CONTROL = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def _role_line(role: Column) -> Column:
    one_line = F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), one_line, F.lit("\n"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    turn = rf"(?s)\Q{START}\E([^\n]*)\n(.*?)\Q{END}\E\n"
    roles, texts = (F.regexp_extract_all(formatted, F.lit(turn), F.lit(group)) for group in (1, 2))

    def restored(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))
        return F.struct(unescaped(role).alias("role"), unescaped(turn["text"]).alias("text"))

    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), restored)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The trained texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda span: unescaped(F.substr(formatted, span["start"] + 1, span["length"])))


def turns_as_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Rows that share a turn follow each other by role and text; a null turn comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree"), place.alias("id"), (place - 1).alias("parent"), "role", "text",
        F.lit(None).cast("double").alias("score"))


def _paths(messages: DataFrame, folder: str, branches: int | None) -> DataFrame:
    """leaf, branch (rank within its tree), total score, member and steps (from the leaf up) of the chosen paths."""
    read = messages.sparkSession.read.parquet
    earlier = messages.select(F.col("message").alias("parent"), F.lit(True).alias("known"))
    before = F.col("known") & (F.col("parent.id") < F.col("message.id"))
    messages.select("message", "parent", "score").join(earlier, "parent", "left").select(
        "message", F.when(before, F.col("parent")).alias("up"), "score").write.parquet(f"{folder}/up/turn=0")
    reach = 0
    # Messages that have reached their root wait: only the others take part in further rounds.
    while not read(f"{folder}/up/turn={reach}").where("up is not null").isEmpty():
        near = read(f"{folder}/up/turn={reach}").where("up is not null")
        far = read(f"{folder}/up").where((F.col("turn") == reach) | F.col("up").isNull()).select(
            F.col("message").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"))
        near.join(far, "up").select("message", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score")).write.parquet(
            f"{folder}/up/turn={reach + 1}")
        reach += 1

    answered = read(f"{folder}/up/turn=0").select(F.col("up").alias("message")).distinct()
    rank = F.row_number().over(Window.partitionBy("message.tree").orderBy(F.desc("score"), "message.id"))
    paths = read(f"{folder}/up").where("up is null").join(answered, "message", "left_anti").select(
        F.col("message").alias("leaf"), rank.alias("branch"), "score", F.col("message").alias("member"), F.lit(0).alias("steps"))
    if branches is not None:
        paths = paths.where(F.col("branch") <= branches)
    for k in reversed(range(reach)):
        above = read(f"{folder}/up/turn={k}").where("up is not null").select(F.col("message").alias("member"), "up")
        both = F.array(F.struct("member", "steps"), F.struct(F.col("up").alias("member"), (F.col("steps") + 2**k).alias("steps")))
        paths = paths.join(above, "member", "left").select("leaf", "branch", "score", F.inline(both)).where("member is not null")
    paths.write.parquet(f"{folder}/paths")
    return read(f"{folder}/paths")


def format_replies(messages: DataFrame, folder: str, branches: int | None = None) -> DataFrame:
    """tree, leaf, branch, score, formatted and loss (spans of start and length in code points) of each path.

    ``messages`` has tree, id, parent, role, text and score. ``branches`` keeps
    only that many best paths of each tree. Steps are written under ``folder``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.struct("tree", "id").alias("message")
    messages.select(key, F.struct(
        F.when(F.col("parent").isNotNull(), F.struct("tree", F.col("parent").alias("id"))).alias("parent"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        _role_line(role).alias("head"), escaped(text).alias("body"), (role == TRAINED_ROLE).alias("trained")).alias("row")
    ).groupBy("message").agg(F.min("row").alias("row")).select("message", "row.*").write.parquet(f"{folder}/messages")
    messages = messages.sparkSession.read.parquet(f"{folder}/messages")

    paths = _paths(messages, folder, branches)
    best = paths.groupBy("member").agg(F.min("branch").alias("trained_in"))
    turns = paths.join(messages.select(F.col("message").alias("member"), "head", "body", "trained").join(best, "member"), "member")
    piece = F.concat("head", "body", F.lit(END + "\n"))
    earlier = Window.partitionBy("leaf").orderBy(F.desc("steps")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(piece)).over(earlier), F.lit(0)) + F.length("head")
    span = F.struct(start.cast("int").alias("start"), F.length("body").alias("length"))
    placed = turns.select("leaf", "branch", "score", "steps", piece.alias("piece"), F.when(
        F.col("trained") & (F.col("branch") == F.col("trained_in")), span).alias("span"))
    pieces = F.sort_array(F.collect_list(F.struct((-F.col("steps")).alias("place"), "piece")))
    return placed.groupBy("leaf", "branch", "score").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss"),
    ).select("leaf.tree", F.col("leaf.id").alias("leaf"), "branch", "score", "formatted", "loss")
