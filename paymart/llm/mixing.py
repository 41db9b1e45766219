"""Mixing sources to target weights with packed blocks.

The words of a source, in a pseudorandom document order, form one stream that is cut into
blocks of a fixed number of words.  A source gets as many output slots as its target asks
for.  Every slot draws its output shard at random, so the counts of sources in one shard are
a multinomial draw around the target mix while the totals are exact.  Slot k of a source maps
through a pseudorandom permutation of the source's block indexes; a new permutation starts
whenever all blocks are used, so no block is taken more often than any other by two or more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.staging import WORD, bucket_count, running_total, stage

#: Primes used as multipliers of the index permutations; a block count shares no factor with most of them.
MULTIPLIERS = (999_983, 999_979, 999_961, 999_959, 999_953, 999_931, 999_917, 999_907)
SLOT_CHUNK = 100_000


@dataclass(frozen=True)
class Mixture:
    """What a mix is made of.

    sources: source, source_size, target, blocks (in all), slots (to fill).
    documents: the input rows with ``_pm_row``, size, source_size and target.
    pieces: for every taken run of words: _pm_row, shard, slot, epoch, first_word, words.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weight sources 1, 2, ... ``cycle``, repeating, by code point of their name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Share all words by weight, with no target above ``max_repeats`` times the source's size.

    What a cap cuts off is shared again by weight.  That ends with one common rate per weight
    for all uncapped sources; the capped ones are those with the least cap per weight.  In that
    order, the rate left for the rest rises with every source that is rightly capped and falls
    afterwards, so it is the greatest.  One row per source is ordered in one task.
    """
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = (
        sources.withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_rate", F.max("_rate").over(everything))
    )
    return rated.withColumn("target", F.least(F.col("_cap"), F.col("_rate") * F.col("weight"))).drop("_cap", "_ratio", "_rate")


def _block_of_slot(slot: Column, blocks: Column, source: Column, seed: int) -> Column:
    """The block index that slot k takes: an affine permutation drawn per source and epoch."""
    epoch, index = F.floor(slot / blocks), F.pmod(slot, blocks)
    draw = F.xxhash64(source, epoch, F.lit(seed))
    usable = F.filter(F.array(*[F.lit(p).cast("long") for p in MULTIPLIERS]), lambda p: F.pmod(blocks, p) != 0)
    multiplier = F.element_at(usable, (F.pmod(draw, F.size(usable)) + 1).cast("int"))
    return F.pmod(F.pmod(multiplier, blocks) * index + F.pmod(draw, blocks), blocks)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    block_words: int = 128,
    max_repeats: int = 3,
    shard_slots: int = 100_000,
    seed: int = 17,
) -> Mixture:
    """Plan a mix of all documents whose sources come near their weights.

    ``docs`` has doc_id, source and text or, instead of text, a ready ``size`` in words;
    other columns are kept.  ``weights`` has (source, weight); by default sources weigh
    1, 2, 3, repeating.  The mix holds as many words as the input.  Null is a source of its
    own.  Empty texts take no part and count 0 words; repeated rows are packed as separate
    documents; an empty table gives an empty mix.  The same input gives the same mix: the
    packing order comes from hashes of doc_id and size, never from the order of rows.
    """
    sized = docs if "size" in docs.columns else docs.withColumn("size", word_count(F.col("text")))
    own = [c for c in sized.columns if c not in ("source_size", "target")]
    sized = stage(sized.select(*own, F.monotonically_increasing_id().alias("_pm_row")), "sized")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    given = cyclic_weights(sizes) if weights is None else weights
    weighted = sizes.alias("s").join(given.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = stage(
        capped_targets(weighted, max_repeats)
        .withColumn("_pm_source", number)
        .withColumn("blocks", blocks)
        .withColumn("slots", F.coalesce(F.least(F.round(F.col("target") / F.col("source_size") * blocks).cast("long"), blocks * max_repeats), F.lit(0))),
        "sources",
    )
    documents = sized.alias("d").join(
        sources.select(F.col("source").alias("_name"), "_pm_source", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("_name")),
    ).drop("_name")

    # Where each document starts in its source's stream of words.
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    narrow = documents.where("size > 0").select("_pm_row", "_pm_source", "size", "doc_id")
    buckets = bucket_count(sized.count())
    placed = running_total(narrow, F.col("size"), "_start", F.pmod(order, F.lit(buckets)), [order, F.col("doc_id"), F.col("size"), F.col("_pm_row")], ["_pm_source"])
    last = F.floor((F.col("_start") + F.col("size") - 1) / block_words)
    begin = F.greatest(F.col("_start"), F.col("block") * block_words)
    in_blocks = (
        placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("_start") / block_words), last)))
        .select(
            "_pm_row", "_pm_source", "block",
            (begin - F.col("_start")).alias("first_word"),
            (F.least(F.col("_start") + F.col("size"), (F.col("block") + 1) * block_words) - begin).alias("words"),
        )
    )

    # Slots are listed in two steps, so that one source's slots are made by many tasks.
    total = sources.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, total // shard_slots)
    chunks = (
        sources.where("slots > 0")
        .select("_pm_source", "blocks", "slots", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOT_CHUNK))).alias("_chunk"))
        .repartition(max(1, min(10_000, total // SLOT_CHUNK)), "_pm_source", "_chunk")
    )
    first = F.col("_chunk") * SLOT_CHUNK
    slots = chunks.select(
        "_pm_source", "blocks", F.explode(F.sequence(first, F.least(first + SLOT_CHUNK, F.col("slots")) - 1)).alias("slot")
    ).select(
        "_pm_source", "slot",
        F.floor(F.col("slot") / F.col("blocks")).alias("epoch"),
        F.pmod(F.xxhash64("_pm_source", "slot", F.lit(seed)), F.lit(shards)).alias("shard"),
        _block_of_slot(F.col("slot"), F.col("blocks"), F.col("_pm_source"), seed).alias("block"),
    )
    pieces = in_blocks.join(slots.hint("merge"), ["_pm_source", "block"]).select("_pm_row", "shard", "slot", "epoch", "first_word", "words")
    return Mixture(sources, documents, pieces)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    mix = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = mix.pieces.groupBy("_pm_row").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "_pm_row", "left").select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and use, whose text is the words taken.

    A document used whole keeps its text as it is; one used in part keeps the runs of words
    taken, in order.  ``n_chars``, where there is one, is counted anew.  Columns of the input
    are returned unchanged otherwise, whatever their names.
    """
    own = ["doc_id", "source", "text"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    mix = mix_sources(docs.select(*own, F.struct(F.lit(0).alias("_pm_none"), *others).alias("_pm_others")))
    uses = mix.pieces.groupBy("_pm_row", "epoch").agg(
        F.sum("words").alias("_words"), F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_runs")
    )
    tokens = F.regexp_extract_all(F.col("text"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    taken = F.array_join(
        F.flatten(F.transform("_runs", lambda r: F.slice("_tokens", (r["first_word"] + 1).cast("int"), r["words"].cast("int")))), ""
    )
    whole = F.col("_words") == F.col("size")
    used = (
        mix.documents.join(uses, "_pm_row")
        .withColumn("_tokens", F.when(~whole, tokens))
        .withColumn("text", F.when(whole, F.col("text")).otherwise(taken))
    )
    columns = {c: F.col(c) if c in own else F.col("_pm_others").getField(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return used.select(*[column.alias(c) for c, column in columns.items()])
