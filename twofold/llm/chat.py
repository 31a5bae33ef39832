"""Training text from logged conversations, without the snapshots that longer logs contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefixes(logs: DataFrame) -> DataFrame:
    """One row per conversation and length: a 128-bit hash of its first ``length`` turns.

    The hash is a running sum of turn hashes that include the turn's place. Each
    64-bit hash is added in two halves, so no sum can overflow.
    """
    hashes = F.transform("turns", lambda t, i: F.struct(F.xxhash64(i, t.role, t.text).alias("a"), F.xxhash64(t.text, t.role, i).alias("b")))
    places = logs.select("conv_id", F.size("turns").alias("n_turns"), F.posexplode(hashes).alias("place", "hash"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    halves = [half for x in ("hash.a", "hash.b") for half in (F.col(x).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(x, 32))]
    prefix = F.array(*(F.sum(half).over(so_far) for half in halves))
    return places.select("conv_id", "n_turns", (F.col("place") + 1).alias("length"), prefix.alias("prefix"))


def _rendered(turn: Column) -> Column:
    """One turn between its markers; markers inside a text lose their meaning."""
    role, text = (F.replace(F.replace(x, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >")) for x in (turn.role, turn.text))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every logged conversation that is not the beginning of a longer one.

    Needs conv_id, turn, role and text; other columns are ignored. Turns follow
    ``turn``, nulls first, ties by role and text; repeated rows count once. A
    null role becomes "unknown" and a null text is empty. Of equal conversations
    the one with the smallest conv_id stays, and ``n_copies`` tells how many
    there were. Turns without a conv_id belong to no conversation and are left
    out. Returns conv_id, n_turns, n_copies, text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    named = turns.where(F.col("conv_id").isNotNull())
    logs = named.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    prefixes = _prefixes(logs)
    whole = prefixes.where("length = n_turns").groupBy("length", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.where("length < n_turns").select("length", "prefix").distinct()
    longest = whole.join(continued, ["length", "prefix"], "left_anti").select("conv_id", "n_copies")
    text = F.array_join(F.transform("turns", _rendered), "")
    return logs.join(longest, "conv_id").select("conv_id", F.size("turns").alias("n_turns"), "n_copies", text.alias("text"))
