"""Mixes sources to target weights by entropy balancing.

Every document gets a rate: how often the mix takes it on average. Among all rates that give each
source its target number of words and stay below a cap, entropy balancing picks those that differ
least from taking every document once. They tilt exponentially with the document's size,

    rate = cap / (1 + (cap - 1) * exp(-tilt * size / mean size of the source)),

with one tilt per source. The tilts solve a convex dual problem; Newton's method finds all of them
at once, from sums that Spark aggregates over the documents. Last, the rates are rounded into whole
copies, largest documents first, each source carrying its rounding error on to smaller documents.

Documents of equal size in a source have the same rate. All steps but the first and the last work
on the number of documents of each size, never on the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.ordering import with_position
from kassa.llm.text import n_words, text_key

#: Newton steps end when every source is this close to its target, as a share of it.
CLOSE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, cap: float) -> DataFrame:
    """(name, source_size, mean_size, target) of each source in `sizes` (source, size, docs).

    Sources take the weights in turn, in code point order with null last, and share `total_share` of
    all words by them. A target stops at `cap` times the source's words; what is over is shared
    again by weight. The result has one row per source, and so have the windows that make it.
    """
    size, docs = F.col("size"), F.col("docs")
    sources = sizes.groupBy("source").agg(F.sum(size * docs).alias("source_size"), F.sum(docs).alias("n_docs"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.array(*[F.lit(float(w)) for w in weights])[place]
    sources = sources.withColumn("weight", weight).withColumn("limit", cap * F.col("source_size"))
    # In this order sources reach their limit one after another while the common factor grows.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = total_share * F.sum("source_size").over(everything)
    factor = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("factor", factor)
    open_factor = F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.col("factor"))
    sources = sources.withColumn("common", F.max(open_factor).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    mean_size = F.greatest(F.lit(1.0), F.col("source_size") / F.col("n_docs"))
    return sources.select(F.col("source").alias("name"), "source_size", mean_size.alias("mean_size"), target.alias("target"))


def rate(tilt: Column, size: Column, mean_size: Column, cap: float) -> Column:
    """How often the mix takes a document of this size on average."""
    return cap / (1 + (cap - 1) * F.exp(-tilt * size / mean_size))


def _full(cap: float) -> Column:
    """Whether a source's target is all that the cap allows; its rate is the cap, and no tilt gives it."""
    return F.col("target") >= cap * F.col("source_size") * (1 - CLOSE)


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float, steps: int = 60) -> DataFrame:
    """`targets` with the tilt that brings each source to its target.

    The words that a source yields grow with its tilt, so each source keeps the interval that must
    hold its tilt, and halves it when a Newton step would leave it. Each step is one aggregate over
    `sizes` and a checkpoint of one row per source.
    """
    # Beyond these tilts even the smallest documents are taken always or never.
    reach = 60.0 * F.col("mean_size")
    state = targets.select("*", F.lit(0.0).alias("tilt"), (-reach).alias("low"), reach.alias("high")).checkpoint()
    for _ in range(steps):
        taken = rate(F.col("tilt"), F.col("size"), F.col("mean_size"), cap)
        slope = taken * (1 - taken / cap) * F.col("size") / F.col("mean_size")
        sums = (
            sizes.join(state, F.col("source").eqNullSafe(F.col("name")))
            .groupBy("source")
            .agg(F.sum(taken * F.col("size") * F.col("docs")).alias("words"),
                 F.sum(slope * F.col("size") * F.col("docs")).alias("slope"))
        )
        over = F.col("words") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        # What a source takes, or below the cap leaves, falls off exponentially; its logarithm is nearly
        # straight, and a Newton step on it lands close.
        limit, upward = cap * F.col("source_size"), F.col("target") > F.col("source_size")
        now, goal = (F.when(upward, limit - x).otherwise(x) for x in (F.col("words"), F.col("target")))
        step = F.when((now > 0) & (goal > 0) & (F.col("slope") > 0), now / F.col("slope") * F.log(now / goal))
        newton = F.col("tilt") + F.when(upward, step).otherwise(-step)
        inside = (newton > low) & (newton < high)
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("name")))
            .select(*targets.columns, F.when(over == 0, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                    low.alias("low"), high.alias("high"),
                    ((F.abs(over) > CLOSE * F.col("target")) & ~_full(cap)).alias("apart"))
            .checkpoint()
        )
        if state.where("apart").isEmpty():
            break
        state = state.drop("apart")
    return state.select(*targets.columns, "tilt")


def whole_copies(rates: pd.DataFrame) -> pd.DataFrame:
    """Rounds one source's rates: of the `docs` documents of a size, the first `extra` get one more copy.

    Sizes go from large to small. Each takes the words still due, to the nearest copy, so what the
    source misses in the end is about half of its smallest document.
    """
    rates = rates.sort_values("size", ascending=False)
    low = np.floor(rates["rate"].to_numpy() + 1e-9)
    due, extras = 0.0, []
    for size, docs, wanted, base in zip(rates["size"], rates["docs"], rates["rate"], low):
        due += size * docs * (wanted - base)
        extra = min(docs, max(0, round(due / size))) if size and wanted > base else 0
        due -= size * extra
        extras.append(extra)
    return rates[["source", "size"]].assign(base=low.astype("int64"), extra=extras)


def document_copies(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, cap: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(id, source, size, source_size, target, copies) of each document: its words, those of its source,
    the words that the mix should take from the source, and how often it takes the document (0 to `cap`).

    Null texts have no words; documents without words are taken once, as they cost nothing. A null
    source is a source of its own. Among documents of equal size hashes of the id and the text decide, so
    reruns agree. Every row is a document, also without an id or with a repeated one. An empty table gives
    an empty result.
    """
    copies = _row_copies(docs, weights, total_share, cap, id_col, text_col, source_col)
    return copies.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies")


def _row_copies(
    docs: DataFrame, weights: tuple[float, ...], total_share: float, cap: int, id_col: str, text_col: str, source_col: str,
) -> DataFrame:
    """The result of `document_copies` with the columns id, source and text_key, which tell documents apart."""
    own = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
        text_key(F.col(text_col)).alias("text_key"), F.monotonically_increasing_id().alias("row")).checkpoint()
    sizes = own.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    targets = source_targets(sizes, weights, total_share, cap)
    tilts = solve_tilts(sizes, targets, float(cap)).checkpoint()
    rates = sizes.join(tilts, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "size", "docs",
        F.when(F.col("size") == 0, 1.0).when(_full(cap), float(cap))
        .otherwise(rate(F.col("tilt"), F.col("size"), F.col("mean_size"), cap)).alias("rate"))
    # A group holds one row for each distinct size of a source, not its documents.
    source_type = docs.schema[source_col].dataType.simpleString()
    rounded = rates.groupBy("source").applyInPandas(whole_copies, f"source {source_type}, size long, base long, extra long")
    return _decided(own, rounded).join(tilts, F.col("source").eqNullSafe(F.col("name")))


def mixed(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, cap: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: each row of `docs` as often as `document_copies` says, with its own columns."""
    copies = _row_copies(docs, weights, total_share, cap, id_col, text_col, source_col)
    # Rows equal in all three share a key, and take the numbers of copies in turn. Structs match where both hold null.
    copies = copies.groupBy(F.struct("id", "source", "text_key").alias("_key")).agg(F.collect_list("copies").alias("_copies"))
    key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text_key(F.col(text_col)).alias("text_key"))
    rows = docs.select(F.struct("*").alias("_doc"), key.alias("_key"))
    rows = rows.withColumn("_number", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    return rows.join(copies, "_key").select("_doc", F.get("_copies", F.col("_number") - 1).alias("_n")).where("_n > 0").select(
        "_doc", F.explode(F.sequence(F.lit(1), F.col("_n")))).select("_doc.*")


def _decided(own: DataFrame, rounded: DataFrame) -> DataFrame:
    """`own` with `copies`: a document's rank among those of its source and size decides."""
    order = [F.col("source"), F.col("size"), F.xxhash64("id"), F.col("id"), F.col("text_key"), F.col("row")]
    ranked = with_position(own, order)
    firsts = ranked.groupBy(F.col("source").alias("_source"), F.col("size").alias("_size")).agg(F.min("position").alias("first"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    cells = firsts.join(rounded, same).drop("source", "size")
    more = (F.col("position") - F.col("first") < F.col("extra")).cast("long")
    return ranked.join(cells, same).select(
        "id", "source", "size", "text_key", (F.col("base") + more).cast("int").alias("copies"))
