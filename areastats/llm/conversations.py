"""Chat logs to training text: drops snapshots that longer logs continue, then renders.

Logs are often cumulative: the same conversation is stored after every exchange.  A hash
over each leading run of turns tells which stored conversations are the beginning of longer
ones; only maximal conversations are rendered.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns hashed and rendered together; a longer conversation continues in further parts.
PART_TURNS = 256


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, part_turns: int) -> DataFrame:
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"),
    )
    rows = rows.where("conv_id is not null and turn is not null")
    return rows.withColumn("part", F.floor(F.col("turn") / part_turns).cast("long"))


def _hash(seed: int) -> Column:
    """A turn's hash with its number, so that the exclusive or of a run also fixes the order."""
    parts = [c for name in ("role", "text") for c in (F.col(name).isNull(), F.coalesce(name, F.lit("")))]
    return F.xxhash64(F.lit(seed), F.col("turn"), *parts)


def maximal_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, copies) of the conversations that no other one continues; of equal ones the smallest id."""
    # Repeated rows would cancel each other out.
    hashed = rows.select("conv_id", "part", "turn", _hash(1).alias("x"), _hash(2).alias("y")).distinct()
    each = hashed.groupBy("conv_id", "part", "turn").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    # A very long conversation is hashed part by part; its parts are then chained.
    parts = each.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("part_x"), F.bit_xor("y").alias("part_y"))
    order = Window.partitionBy("conv_id").orderBy("part")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select(
        "conv_id", "part", F.lead("part").over(order).isNull().alias("last_part"),
        *(F.bit_xor(f"part_{c}").over(upto).alias(f"sum_{c}") for c in "xy"),
        *(F.bit_xor(f"part_{c}").over(upto).bitwiseXOR(F.col(f"part_{c}")).alias(f"before_{c}") for c in "xy"),
    )
    whole = parts.where("last_part").groupBy("sum_x", "sum_y").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = each.select(
        "conv_id", "part", F.lead("turn").over(inside).isNotNull().alias("goes_on"),
        *(F.bit_xor(c).over(running).alias(c) for c in "xy"),
    )
    longer = (
        prefixes.join(parts, ["conv_id", "part"]).where("goes_on or not last_part")
        .select(F.col("x").bitwiseXOR(F.col("before_x")).alias("sum_x"), F.col("y").bitwiseXOR(F.col("before_y")).alias("sum_y"))
        .distinct()
    )
    return whole.join(longer, ["sum_x", "sum_y"], "left_anti").select("conv_id", "copies")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Renders maximal conversations as ``<|role|>`` lines followed by the turn's text.

    Returns ``conv_id``, ``part`` (0 for the first ``part_turns`` turn numbers, and so on), ``n_turns``,
    ``copies`` (equal conversations, this one included) and ``text``.  Repeated rows count
    once; different rows with one turn number follow each other by role and text.  A null
    role is written as ``unknown``, a null text as empty.  Rows without a conversation or
    turn number can't be placed and are left out.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col, part_turns)
    kept = rows.join(maximal_conversations(rows), "conv_id")
    gathered = kept.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"),
        F.max("copies").alias("copies"),
    )
    lines = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"]))
    return gathered.select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), "copies", F.array_join(lines, "\n").alias("text"))
