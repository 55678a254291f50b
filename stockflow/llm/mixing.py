"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a share of the words to take by its weight, at most a given
multiple of what it holds; what is over is shared again by weight among the
others.  The words to take are handed out in equal blocks, first to sources and
then to the shards of each source (documents by a seeded hash), always to the
highest quotient ``target / (2 k + 1)``.  A shard takes its quota as whole
passes over its documents plus one run of blocks from a seeded start.

Only DataFrame functions are used.  No window holds more than one shard's
documents, one source's shards or the list of sources, so a source may hold any
part of all rows.  Null texts have size zero; a null source is a source of its
own; repeated rows count each for itself (equal ids share a place in the order,
so ties are broken by size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import stage

#: Words of a block, and about how many words a shard holds.
BLOCK_WORDS, SHARD_WORDS = 16, 200_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target``: the words to take from each ``(source, source_size)``.

    The weights repeat over the sources in code-point order, null last.  Sharing
    again and again what is over ends at one level for all sources that stay
    below their limit: ``target = min(limit, level * weight)``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.row_number().over(order) - 1) % len(weights)))
    table = table.withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(share)
    # The level if exactly the sources before this one, in the order in which they fill up, are at their limit;
    # of the levels that keep this source within its own limit the highest belongs to the first such source.
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    table = table.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return table.withColumn("target", F.least("limit", level * F.col("weight"))).drop("level", "limit")


def apportion(units: DataFrame, within: list[str], unit: list[str], value: str, seats: str, out: str) -> DataFrame:
    """Adds ``out``: the seats of each unit by the highest quotients value / (2 k + 1).

    ``seats`` is the number to hand out in each group of the columns ``within``.
    Two scales bound every unit's seats from below and above; only the few
    quotients between the bounds are ranked, at most two for each unit on average.
    """
    group = Window.partitionBy(*within)
    count, total = F.count(F.lit(1)).over(group), F.sum(value).over(group)

    def seats_at(number: Column) -> Column:
        ratio = F.when(total > 0, F.col(value) * F.greatest(number, F.lit(0.0)) / total).otherwise(0.0)
        return F.floor(ratio + 0.5)

    table = units.withColumns({"_low": F.greatest(seats_at(F.col(seats) - count / 2 - 1), F.lit(0)),
                               "_high": seats_at(F.col(seats) + count / 2 + 1)})
    table = table.withColumn("_left", F.col(seats) - F.sum("_low").over(group))
    seat = F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low"), F.col("_high") - 1)))
    ranked = table.withColumn("_seat", seat)
    best = Window.partitionBy(*within).orderBy((F.col(value) / (2 * F.col("_seat") + 1)).desc_nulls_last(), *unit)
    won = F.col("_seat").isNotNull() & (F.row_number().over(best) <= F.col("_left"))
    return (ranked.withColumn("_won", won.cast("long")).groupBy(*units.columns)
            .agg((F.first("_low") + F.sum("_won")).alias(out)))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, source, size, source_size, target, taken, *keep)`` for every row of ``docs``.

    ``keep`` names further columns of ``docs``, such as a key of the row where ids repeat.

    ``taken`` is how many words of the document the mix takes, repeats counted:
    at most ``most`` times its size.  The same rows and seed give the same mix.
    """
    sizes = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), *keep), "mix-sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = sources.withColumns({
        "shards": F.ceil(F.greatest(F.col("source_size") / SHARD_WORDS, F.lit(1.0))),
        "blocks": F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)})
    sources = stage(apportion(sources, [], ["source"], "target", "blocks", "source_blocks"), "mix-sources")
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
              .select("id", sizes["source"], "size", *keep, "source_size", "target", "source_blocks",
                      F.pmod(F.xxhash64("id", F.lit(seed)), "shards").alias("shard")))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                   F.first("source_blocks").alias("source_blocks"))
    shards = stage(apportion(shards, ["source"], ["shard"], "shard_size", "source_blocks", "quota"), "mix-shards")
    shards = shards.select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size",
                           F.least(F.col("quota") * BLOCK_WORDS, F.floor(F.col("shard_size") * most)).alias("words"))
    rows = placed.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size", *keep)
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    size, of_shard = F.col("size"), F.col("shard_size")
    # The run of blocks after the whole passes starts at a seeded block and goes round the end of the shard.
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), F.greatest(F.floor(of_shard / BLOCK_WORDS), F.lit(1)))
    rows = rows.withColumns({"end": end, "start": start * BLOCK_WORDS, "run": F.col("words") % F.greatest(of_shard, F.lit(1))})

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.least(F.col("end"), high) - F.greatest(F.col("end") - size, low), F.lit(0))

    stop = F.col("start") + F.col("run")
    taken = (size * F.floor(F.col("words") / F.greatest(of_shard, F.lit(1)))
             + overlap(F.col("start"), F.least(stop, of_shard)) + overlap(F.lit(0), stop - of_shard))
    return rows.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                       taken.cast("long").alias("taken"), *keep)
