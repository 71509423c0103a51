"""Format conversations into training windows under a token budget.

Prefix sums of the turns' tokens choose where windows begin: each takes whole new
turns up to its share of the budget. Before them it repeats the system turn and as
much recent history as another share allows. Only assistant texts that are new in a
window lie under its loss mask, so every target is learned once. All of it is SQL
expressions over groups of bounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens of a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 2048, 512
#: Turn numbers handled together; windows begin anew at the border, with the history before it.
SECTION = 512
#: Fewest tokens that a turn counts, by its markers.
_LEAST_TOKENS = 8
TURN_END = "<|end|>"
#: Characters that control strings are made of, and what stands for them inside texts.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&lsq;"), ("]", "&rsq;"))


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def estimated_tokens(text: Column) -> Column:
    """Most tokens that a turn with its markers takes: one for three bytes of lower-case words, and one for every other byte.

    Digits, capitals, signs and scripts other than Latin can take a token for each byte.
    """
    others = F.octet_length(F.regexp_replace(text, "[a-z ]+", ""))
    return (others + F.ceil((F.octet_length(text) - others) / 3)).cast("long")


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation: conv_id, section, window, text, new_from and loss.

    ``text`` holds turns as ``<|role|>text<|end|>``. Turns from character ``new_from`` on
    are new in the window, those before it repeated. ``loss`` lists the character
    spans (end exclusive) of new assistant texts. Turns are ordered by turn, role and
    text; null roles and texts are empty, repeated rows are turns of their own and
    a null conv_id is a conversation. A turn over the budget gets a window of its own, behind the system turn, which is then longer.
    """
    at = F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(2**40)))
    # The last turns of a section are history for the next one too.
    carried = F.pmod("turn", F.lit(SECTION)) >= SECTION - history // _LEAST_TOKENS
    sections = F.array(F.struct(at.alias("section"), F.lit(False).alias("old")), F.when(carried, F.struct((at + 1).alias("section"), F.lit(True).alias("old"))))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("shown", F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"), escape(F.col("text")), F.lit(TURN_END)))
    rows = rows.withColumn("tokens", estimated_tokens(F.col("shown")))
    order = F.struct("turn", "role", "text")
    openings = rows.groupBy("conv_id").agg(F.min_by(F.struct("turn", "role", "shown", "tokens"), order).alias("first"))
    rows = rows.select("*", F.inline(F.array_compact(sections)))

    inside = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({"upto": F.sum("tokens").over(inside), "n": F.row_number().over(inside)})
    turn = F.struct(
        "n",
        "turn",
        "old",
        "upto",
        (F.col("upto") - F.col("tokens")).alias("before"),
        "shown",
        (F.col("role") == "assistant").alias("target"),
        (F.char_length(escape(F.col("role"))) + 4).alias("head"),
    )
    sections = summed.groupBy("conv_id", "section").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    sections = sections.join(openings, sections["conv_id"].eqNullSafe(openings["conv_id"])).select(sections["*"], "first")
    return (
        sections.withColumn("n_old", F.expr("size(filter(t, x -> x.old))"))
        .where("n_old < size(t)")
        # Whether the section's turns include the system turn.
        .withColumn("own", F.expr("first.role = 'system' AND first.turn <=> t[0].turn"))
        .withColumn("system", F.expr("if(first.role = 'system', first.shown, '')"))
        .withColumn("room", F.expr(f"{budget - history} - if(first.role = 'system', first.tokens, 0)"))
        # Numbers of the turns that begin a window: the first, and each that the prefix sum no longer admits.
        .withColumn(
            "starts",
            F.expr(
                """aggregate(slice(t, n_old + 1, size(t)), named_struct('base', t[n_old].before, 'starts', array(n_old + 1)),
                (a, x) -> if(x.n > n_old + 1 AND x.upto - a.base > room,
                  named_struct('base', x.before, 'starts', array_append(a.starts, x.n)), a), a -> a.starts)"""
            ),
        )
        .select("conv_id", "section", "t", "own", "system", "room", F.posexplode("starts").alias("window", "start"), "starts")
        .withColumn("stop", F.expr("coalesce(get(starts, window + 1), size(t) + 1)"))
        .withColumn("new", F.expr("slice(t, start, stop - start)"))
        .withColumn(
            "repeated",
            F.expr(
                # A long new turn leaves less room for history.
                f"""filter(slice(t, 1, start - 1), x -> t[start - 1].before - x.before
                  <= {history} - greatest(0, t[stop - 2].upto - t[start - 1].before - room)
                AND NOT (own AND x.n = 1))"""
            ),
        )
        .withColumn(
            "prefix",
            F.expr("concat(if(own AND start = 1, '', system), array_join(transform(repeated, x -> x.shown), ''))"),
        )
        .withColumn("new_from", F.char_length("prefix"))
        .select(
            "conv_id",
            "section",
            "window",
            F.expr("concat(prefix, array_join(transform(new, x -> x.shown), ''))").alias("text"),
            "new_from",
            F.expr(
                f"""aggregate(new, named_struct('at', new_from, 'spans', cast(array() as array<struct<start:int,end:int>>)),
                (a, x) -> named_struct('at', a.at + char_length(x.shown), 'spans', if(x.target,
                  array_append(a.spans, named_struct('start', a.at + x.head,
                    'end', a.at + char_length(x.shown) - {len(TURN_END)})), a.spans)), a -> a.spans)"""
            ).alias("loss"),
        )
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns and targets that formatted windows hold, each once: conv_id, section, window, turns and targets."""
    new = F.split(F.expr("substring(text, new_from + 1)"), r"<\|end\|>")
    parts = F.transform(F.filter(new, lambda x: x != ""), lambda x: F.split(F.substring(x, 3, 2**30), r"\|>", 2))
    turns = F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
    targets = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "section", "window", turns.alias("turns"), targets.alias("targets"), F.char_length("text").cast("long").alias("size"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back and digest each conversation's turns and targets."""
    read = read_turns(format_conversations(turns))
    parts = F.array_sort(F.collect_list(F.struct("section", "window", "turns", "targets")))
    whole = read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("size").alias("formatted_chars"))
    spoken = F.flatten(F.transform("parts", lambda p: p["turns"]))
    learned = F.array_join(F.flatten(F.transform("parts", lambda p: p["targets"])), "")
    lines = F.array_join(F.transform("spoken", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.withColumns({"spoken": spoken, "learned": learned}).select(
        "conv_id",
        F.size("spoken").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def stored_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``conversations``."""
    return spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
