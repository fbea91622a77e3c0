"""Chat formatting in windows of a token budget, with a loss mask on the assistant's words.

A long conversation doesn't fit a model's context.  Prefix sums of turn tokens
cut it between turns into spans.  Each span becomes one window: the system turn,
a limited stretch of the turns before the span, and the span itself, which
together keep to the budget.  Only
assistant texts of the span itself are targets, so that each is learned once;
repeated turns are context.

Turns stand between control strings.  The same strings inside a text are
escaped by a backslash after their first character, which reading removes again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamloom.llm.expressions import let

OPEN, CLOSE, LINE = "<|turn|>", "<|end|>\n", "<|line|>"
SYSTEM, ASSISTANT = "system", "assistant"

#: What follows < or [ in the control strings of this template and of other common ones.
_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _TAIL, "$1$2$3")


def turn_tokens(text: Column) -> Column:
    """An estimate without a vocabulary: three bytes a token, and four tokens to mark the turn."""
    return F.ceil(F.octet_length(text) / 3) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512,
                 count: Callable[[Column], Column] = turn_tokens) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as training windows.

    Returns conv_id, window (from 0), text, n_repeated (leading turns that are
    context from earlier windows) and targets, the loss mask: struct(start,
    length) in characters of text, start from 1.

    ``count`` gives the tokens of a turn's text; pass the count of your own vocabulary for
    an exact budget.  The system turn comes off the budget first, then repeated turns: at most
    ``history`` tokens and a quarter of what is left.  No text is ever cut, so a window exceeds
    the budget only where one turn is too long for the rest, or where the system turn leaves less
    than an eighth.  Turns of equal number are ordered by role and text; a null role or text is empty.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("tokens", count(F.col("text"))).withColumn("n", F.row_number().over(order))
    is_system = (F.col("n") == 1) & (F.col("role") == SYSTEM)
    # the first turn is there in every window if it is the system's, so it takes no part in the sums
    left = F.greatest(F.lit(budget) - F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(whole), F.lit(budget // 8))
    rows = (
        rows.withColumn("left", left)
        .withColumn("history", F.least(F.lit(history), F.floor(F.col("left") / 4)))
        .withColumn("room", F.col("left") - F.col("history"))
        .withColumn("first", F.when(F.first("role").over(whole) == SYSTEM, 2).otherwise(1))
        .withColumn("tokens", F.when(is_system, 0).otherwise(F.col("tokens")))
        .withColumn("stop", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        # short turns that start within three quarters of the room fit it together; a longer turn is a span of its own
        .withColumn("long", F.col("tokens") > F.col("room") / 4)
        .withColumn("slot", F.floor((F.col("stop") - F.col("tokens")) / (F.col("room") * 0.75)))
    )
    cut = F.col("long") | F.lag("long").over(order) | (F.col("slot") != F.lag("slot").over(order))
    rows = rows.withColumn("cut", F.when((F.col("n") > F.col("first")) & cut, 1).otherwise(0))
    rows = rows.withColumn("span", F.sum("cut").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    span_stop = F.max("stop").over(Window.partitionBy("conv_id", "span"))
    rows = rows.withColumn("last", F.max("span").over(whole)).withColumn("span_stop", span_stop)
    again = (F.col("span") < F.col("last")) & (F.col("span_stop") - F.col("stop") + F.col("tokens") <= F.col("history"))
    windows = (
        F.when(is_system, F.sequence(F.lit(0), F.col("last")))
        .when(again, F.array(F.col("span"), F.col("span") + 1))
        .otherwise(F.array("span"))
    )
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        rows.select("conv_id", "n", "span", "role", head.alias("head"), body.alias("body"), F.explode(windows).alias("window"))
        .withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head") + 1)
        .withColumn("repeated", F.col("span") < F.col("window"))
    )
    target = F.when((F.col("role") == ASSISTANT) & ~F.col("repeated"),
                    F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")))
    return (
        pieces.groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("pieces"),
             F.count_if("repeated").cast("int").alias("n_repeated"), F.array_sort(F.collect_list(target)).alias("targets"))
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_repeated", "targets")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations again: conv_id, turns (role, text), each once and in order, targets, the texts under the
    mask, and formatted_chars, the length of all windows."""
    marked = F.split(F.col("text"), r"<\|end\|>\n")
    own = F.slice(marked, F.col("n_repeated") + 1, F.size(marked) - 1 - F.col("n_repeated"))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescape(F.replace(F.substr(role, F.lit(len(OPEN) + 1)), F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(F.substr(piece, F.length(role) + 2)).alias("text"))

    learned = let(F.col("text"), lambda text: F.transform(
        "targets", lambda t: unescape(F.substr(text, t["start"], t["length"]))))
    parts = windows.select("conv_id", F.struct("window", F.transform(own, turn).alias("turns"), learned.alias("targets")).alias("part"),
                           F.length("text").alias("chars"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part"), lambda a, b: a["window"] - b["window"]).alias("parts"),
                                          F.sum("chars").alias("formatted_chars"))
    return joined.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.targets").alias("targets"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and check what a reader of the windows gets back: counts and digests of turns and targets."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return read_windows(chat_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
