"""Logged conversations: collapse cumulative snapshots, then render.

Chat services often log a conversation again after every turn, so the log holds each prefix of it.
Every conversation gets a rolling hash over its turns; one whose full hash equals the hash of a
proper prefix of a longer conversation is a snapshot of that and is dropped. Among equal
conversations the one with the smallest id stays.

Turns are hashed and rendered in parts of PART_TURNS turn numbers. The rolling hash is a sum modulo two
of turn hashes, so the parts of one conversation are hashed in parallel and only their totals are
added up in order. The rendered parts then make one row per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 64
# Far more than a training text holds; it keeps a runaway log from becoming a row that fits no memory.
ROW_BYTES = 64 * 1024 * 1024


def conversation_parts(turns: DataFrame) -> DataFrame:
    """Turns grouped by conversation and part, in order: `conv_id, part, turns`. Repeated rows count once."""
    turn = F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    part = F.floor(F.col("t.turn") / PART_TURNS)
    return rows.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_set("t")).alias("turns"))


def _rolling(seed: int) -> Column:
    """Per turn of a part, the combined hash of the part's turns up to it."""

    def own(t):
        return F.xxhash64(F.lit(seed), t["turn"], t["role"], t["text"])

    def step(done, t):
        return F.concat(done, F.array(F.element_at(done, -1).bitwiseXOR(own(t))))

    first = F.transform(F.slice("turns", 1, 1), own)
    return F.aggregate(F.slice("turns", F.lit(2), F.size("turns")), first, step)


def rolling_hashes(parts: DataFrame) -> DataFrame:
    """One row per turn position: `conv_id, n, hash_a, hash_b, is_last`, hashing the first `n` turns."""
    own = parts.select("conv_id", "part", _rolling(1).alias("a"), _rolling(2).alias("b"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv_id").orderBy("part")
    nothing = F.lit(0).cast("long")
    placed = own.select(
        "conv_id",
        F.arrays_zip("a", "b").alias("turns"),
        F.size("a").alias("size"),
        F.coalesce(F.sum(F.size("a")).over(before), nothing).alias("n_before"),
        F.coalesce(F.bit_xor(F.element_at("a", -1)).over(before), nothing).alias("a_before"),
        F.coalesce(F.bit_xor(F.element_at("b", -1)).over(before), nothing).alias("b_before"),
        F.lead("part").over(after).isNull().alias("last_part"),
    )
    each = placed.select("*", F.posexplode("turns").alias("at", "t"))
    return each.select(
        "conv_id",
        (F.col("n_before") + F.col("at") + 1).alias("n"),
        F.col("t.a").bitwiseXOR(F.col("a_before")).alias("hash_a"),
        F.col("t.b").bitwiseXOR(F.col("b_before")).alias("hash_b"),
        (F.col("last_part") & (F.col("at") + 1 == F.col("size"))).alias("is_last"),
    )


def maximal_conversations(parts: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of another: `conv_id`."""
    hashes = rolling_hashes(parts)
    key = ["n", "hash_a", "hash_b"]
    prefixes = hashes.where("not is_last").select(*key).distinct()
    whole = hashes.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes, key, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Render the maximal conversations of `conv_id, turn, role, text`: `conv_id, part, n_turns, text`.

    Each turn becomes `<|role|>`, a line feed, the text and a line feed, and a conversation is one row,
    `part` 0. Only one of more than `row_bytes` goes on in further rows. Turns follow their number, then role
    and text; those without a number come last. A null role is `unknown`, a null text is empty, rows
    without a conversation id are left out, and an empty table gives no rows.
    """
    parts = conversation_parts(turns)
    lines = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    kept = parts.join(maximal_conversations(parts), "conv_id", "left_semi")
    rendered = kept.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    row = F.floor(F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0)) / row_bytes)
    pieces = F.array_sort(F.collect_list(F.struct("part", "text")))
    rows = rendered.withColumn("row", row).groupBy("conv_id", "row").agg(F.sum("n_turns").cast("int").alias("n_turns"), pieces.alias("pieces"))
    # Rows are numbered without gaps, also behind a part that fills several.
    part = (F.row_number().over(Window.partitionBy("conv_id").orderBy("row")) - 1).cast("long")
    return rows.select("conv_id", part.alias("part"), "n_turns", F.array_join("pieces.text", "").alias("text"))
