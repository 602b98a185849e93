"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is shuffled, laid out as one stream of words and cut into blocks
of equal length. The mix is a sequence of slots: points of a golden-ratio
lattice are mapped through the sources' cumulative weights, so that any stretch
of the schedule is close to the target proportions. The r-th slot of a source
takes its r-th block, starting over when the blocks run out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import block_bits, hash_block, running_total, stored, whole_text

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
#: Slots explode from their source's row in runs of this many.
SLOT_RUN = 4096
GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    The sources, by code point with null last, take the weights in turn and
    share the total of all sizes. A target stops at ``max_repeats`` times its
    source; the excess goes to the others by weight. The common level is found
    by sorting the sources by the level at which each would stop, so the windows
    here hold one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("place", place).withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
    capped = weighted.withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("stops_at", F.col("cap") / F.col("weight"))
    by_stop = everything.orderBy("stops_at", "place")
    used = F.coalesce(F.sum("cap").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", (F.sum("source_size").over(everything) - used) / left)
    first = F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "place", "level"))).over(everything)["level"]
    return levels.withColumn("common", first).select(
        "source", "place", "source_size", F.coalesce(F.least("cap", F.col("common") * F.col("weight")), "cap").alias("target"),
    )


def block_words(total: int) -> int:
    """Words per block: a millionth of the corpus up to 1,024, and more only
    where the schedule would pass 2**30 slots."""
    return max(1, min(total >> 20, 1024), -(-total >> 30))


def slot_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """``(source, slot, rank)`` for every slot of ``sources(source, place, slots)``:
    slot ``i`` holds lattice point ``i * step mod n``, and a source owns as many
    consecutive points as it has slots."""
    if n_slots < 1:
        step = inverse = 1
    else:
        step = max(1, round(n_slots * GOLDEN))
        while math.gcd(step, n_slots) > 1:
            step += 1
        inverse = pow(step, -1, n_slots) if n_slots > 1 else 0
    before = Window.partitionBy().orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sources.where("slots > 0").withColumn("low", F.coalesce(F.sum("slots").over(before), F.lit(0)))
    runs = ranges.select("source", (F.col("low") + F.col("slots")).alias("high"), F.explode(F.expr(f"sequence(low, low + slots - 1, {SLOT_RUN}L)")).alias("start"))
    spread = runs.repartition("source", "start")
    points = spread.select("source", F.explode(F.expr(f"sequence(start, least(start + {SLOT_RUN}L, high) - 1)")).alias("point"))
    slots = points.select("source", (F.col("point") * inverse % max(n_slots, 1)).alias("slot"), F.lit(1).cast("long").alias("one"))
    stretch = 1 << block_bits(n_slots)
    ranked = running_total(slots.withColumn("stretch", F.floor(F.col("slot") / stretch)), "one", ["source"], "stretch", ["slot"], "rank")
    return ranked.select("source", "slot", "rank")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words the mix takes, repeats counted), ``source`` and
    ``first_slot`` (null if nothing is taken).

    Words end at ASCII white space. A null text has no words and nothing is
    taken from it; a null source is a source of its own. Repeated rows are
    documents of their own. Equal input gives an equal plan. No document gives
    more than ``max_repeats`` times its size. Other columns are ignored.
    """
    words = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    sizes = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", words.alias("size")), "mix-sizes")
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    cut = block_words(total)
    blocks = F.ceil(F.col("source_size") / cut)
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long")
    sources = stored(source_targets(sizes, weights, max_repeats).withColumn("blocks", blocks).withColumn("slots", slots), "mix-sources")
    n_slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    facts = sources.select(F.col("source").alias("s"), "source_size", "target", "blocks")

    schedule = slot_schedule(sources.select("source", "place", "slots"), n_slots)
    ranked = schedule.join(facts, F.col("source").eqNullSafe(F.col("s")))
    turns = ranked.groupBy("s", (F.col("rank") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times"), F.min("slot").alias("slot"))

    shuffled = sizes.withColumn("h", F.xxhash64("doc_id", "source")).withColumn("part", hash_block(F.col("h"), block_bits(rows)))
    placed = running_total(shuffled, "size", ["source"], "part", ["h", "doc_id", "size"], "start")
    touched = F.expr(f"explode(sequence(start div {cut}, (start + greatest(size, 1) - 1) div {cut}))")
    pieces = placed.select("row", "doc_id", "source", "size", "start", touched.alias("piece"))
    inside = F.least(F.col("start") + F.col("size"), (F.col("piece") + 1) * cut) - F.greatest(F.col("start"), F.col("piece") * cut)
    met = pieces.join(turns, F.col("source").eqNullSafe(F.col("s")) & (F.col("piece") == F.col("block")), "left")
    taken = met.groupBy("row", "doc_id", "source", "size").agg(
        F.coalesce(F.sum(inside * F.col("times")), F.lit(0)).alias("taken"), F.min(F.when(inside > 0, F.col("slot"))).alias("first_slot"),
    )
    return taken.join(facts, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot",
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row per whole
    take of a document, and at most one document per source and pass cut to the
    words that its target still needs. Untaken documents do not appear, except
    those without words, which cost the mix nothing and are kept once.

    ``doc_id`` must tell the rows of ``docs`` apart."""
    plan = mix_plan(docs, weights, max_repeats).select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    whole = F.when(F.col("_size") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.concat(F.array_repeat(F.lit(0).cast("long"), F.expr("int(_taken div greatest(_size, 1))")), F.filter(F.array(F.col("_taken") % F.greatest("_size", F.lit(1))), lambda x: x > 0))
    )
    # As one struct, columns of any name stay apart from those of the plan.
    rows = docs.select(F.struct("*").alias("_row")).join(plan, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    takes = rows.select("_row", F.explode(whole).alias("_cut"))
    first_words = F.expr(f"regexp_extract(_row.text, concat('^(?:{SPACE}*+{WORD}+){{', _cut, '}}+'), 0)".replace("\\", "\\\\"))
    text = F.when(F.col("_cut") > 0, first_words).otherwise(F.col("_row.text"))
    return takes.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")
