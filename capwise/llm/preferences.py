"""Format preference data: one prompt, and a chosen and a rejected completion.

The turns that both conversations begin with are rendered once as the prompt.
What follows differs, and becomes the two completions; in them only the
assistant's words are to be learned, and spans say where they are.

Marks such as ``<|end|>`` open and close turns.  Where a text holds ``<|`` itself, a
second bar follows, so nobody can forge a turn; taking that bar away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
LEARNED = "assistant"
SPANS = "array<struct<start:long,stop:long>>"


def _rendered(turns: Column) -> Column:
    """(text, spans): the turns in the chat format, and the code points of the learned words with their end mark."""
    head, tail = OPEN.split("{}")

    def add(seen: Column, turn: Column) -> Column:
        opening = F.concat(F.lit(head), turn["role"], F.lit(tail))
        start = seen["n"] + F.length(opening)
        stop = start + F.length(turn["text"]) + len(CLOSE)
        span = F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))
        return F.struct(
            F.array_append(seen["parts"], F.concat(opening, turn["text"], F.lit(CLOSE))).alias("parts"), stop.cast("long").alias("n"),
            F.when(turn["role"] == LEARNED, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("n"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, start, add, lambda seen: F.struct(F.array_join(seen["parts"], "").alias("text"), seen["spans"].alias("spans")))


def format_pairs(turns: DataFrame) -> DataFrame:
    """(pair_id, shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans), one row for each pair.

    ``turns`` has pair_id, chosen (boolean), turn, role and text.  Turns go by
    number; ties go by role and text, and repeated rows are one turn.  A null
    role or text is empty, and a role loses blanks and the characters of marks.  Rows without a pair, a side or a number are left
    out.  If one side is missing or both are equal, a completion is empty.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||")).alias("text")
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[<|>\s]+", "").alias("role")
    rows = turns.where("pair_id is not null and chosen is not null and turn is not null").select(
        "pair_id", "chosen", F.struct("turn", role, text).alias("t"))
    both = rows.groupBy("pair_id").agg(*(
        F.array_sort(F.collect_set(F.when(F.col("chosen") == side, F.col("t")))).alias(name)
        for name, side in (("a", True), ("b", False))))
    same = lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"])
    alike = F.zip_with("a", "b", lambda x, y: F.coalesce(same(x, y), F.lit(False)))
    both = both.withColumn("differ", F.array_position(alike, F.lit(False)).cast("int"))
    both = both.withColumn("n", F.when(F.col("differ") > 0, F.col("differ") - 1).otherwise(F.size("a")))
    rest = lambda side: F.slice(side, F.col("n") + 1, F.size(side))
    done = both.select("pair_id", F.col("n").alias("shared_turns"), _rendered(F.slice("a", F.lit(1), F.col("n"))).alias("p"),
                       _rendered(rest("a")).alias("c"), _rendered(rest("b")).alias("r"))
    return done.select("pair_id", "shared_turns", F.col("p.text").alias("prompt"), F.col("c.text").alias("chosen"),
                       F.col("c.spans").alias("chosen_spans"), F.col("r.text").alias("rejected"), F.col("r.spans").alias("rejected_spans"))
