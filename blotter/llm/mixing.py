"""Mix text sources to target weights, in exact words.

Every source gets a word target from its weight.  Whole passes over a source
are taken first; the rest of its target comes from one more pass that stops
when the target is reached.  A pass is cut into blocks of documents, so each
source has an exact quota of blocks.  A splitting tree deals these quotas to
output shards: each node puts its blocks in a random order and hands one half to either
child, which makes the quotas of a shard multivariate hypergeometric, as in a
full shuffle, while the totals stay exact.  Every shard then draws its quota
from the source's permuted blocks, no block twice, and shuffles its documents.

A document's block follows from its hash.  So the plan is a small table of
blocks (about as many as the square root of the number of documents) that is
broadcast to the documents, whose texts are shuffled once, to their shards.
Only in the one block of a source where its target is reached are documents
put in an order.

Everything is a DataFrame or SQL expression.  Random choices are hashes of the
seed, the document key and the text, so reruns agree.

Defined results: rows with a missing or repeated key are documents of their
own, and equal rows share alike; a null text has no words; a null source is a
source of its own and comes last; documents and sources without words are not taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.llm.tables import WORD, saved

WEIGHTS = (5.0, 2.0, 1.0)      # dealt to the sources in order, repeating
MAX_PASSES = 3                 # no document is taken more often
SHARD_BLOCKS = 4               # blocks in an output shard, about
ALL_WORDS = 2 ** 62


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its number, blocks in a pass, size in words and target in words.

    Targets share the total size by weight but stop at ``max_passes`` times the
    source's size; the excess goes to the others by weight.  Ordered by
    size per weight, the sources that reach their stop come first, so running
    sums settle all of them at once.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
             .withColumn("blocks", F.ceil(F.col("docs") / F.sqrt(F.sum("docs").over(Window.partitionBy()))))
             .withColumn("source_no", F.row_number().over(everything) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.col("source_no") % len(weights) + 1).cast("int")))
             .withColumn("stop", F.col("source_size") * F.lit(float(max_passes))))
    ordered = Window.orderBy(F.col("stop") / F.col("weight"), "source_no")
    before, whole = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("stop").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    stops = F.col("stop") <= F.col("level") * F.col("weight")
    table = table.withColumn("stops", stops).withColumn(
        "shared_level", F.min(F.when(~stops, F.struct(F.col("stop") / F.col("weight"), "source_no", "level")))
        .over(whole)["level"])
    return table.select(
        "source", "source_no", "blocks", "source_size",
        F.when(F.col("stops"), F.col("stop")).otherwise(F.col("shared_level") * F.col("weight")).alias("target"))


def dealt_quotas(slots: DataFrame, seed: int) -> DataFrame:
    """A shard for every block slot (``source_no``, ``slot`` from 1) by a splitting tree over the quotas."""
    total, levels = slots.count(), 0
    while total > SHARD_BLOCKS << levels:
        levels += 1
    out = slots.select("source_no", "slot", F.lit(0).alias("shard"))
    for level in range(levels):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source_no", "slot")
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(order, "source_no", "slot"))
        out = out.withColumn("shard", F.col("shard") * 2 + (2 * place > F.count("*").over(node)).cast("int"))
    # Each shard draws the next blocks of the source's permuted ones, as many as its quota.
    drawn = F.row_number().over(Window.partitionBy("source_no").orderBy("shard", "slot"))
    return out.select("source_no", drawn.alias("slot"), "shard")


def _spot(key: str, text: str, seed: int) -> Column:
    """A document's hash, from which its block and its place in the block follow."""
    return F.xxhash64(F.lit(seed), F.col(_name(key)), F.col(_name(text)))


def _block(blocks: str = "blocks") -> Column:
    return F.pmod(F.xxhash64("spot"), F.col(blocks))


def block_plan(sizes: DataFrame, sources: DataFrame, seed: int, whole: bool) -> DataFrame:
    """What the mix takes of each block: source_no, block, ``places`` (pass and shard), ``passes``, and where
    the last pass ends inside the block: documents before ``cut_spot`` come whole, the one there with ``cut_words``.
    """
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "spot", "size", "source_no", "source_size", "target", _block().alias("block"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = placed.groupBy("source_no", "block").agg(
        F.sum("size").alias("block_size"), F.first(passes).cast("int").alias("passes"),
        F.first(F.round(F.col("target") - passes * F.col("source_size"))).cast("bigint").alias("rest"))
    turn = Window.partitionBy("source_no", "pass").orderBy(F.xxhash64(F.lit(seed), "source_no", "pass", "block"), "block")
    slots = (blocks.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("passes") + 1)))
             .withColumn("left", F.col("rest") - F.sum("block_size").over(turn) + F.col("block_size"))
             .where("pass <= passes OR left > 0"))
    numbered = F.row_number().over(Window.partitionBy("source_no").orderBy(
        "pass", F.xxhash64(F.lit(seed), "source_no", "pass", "block"), "block"))
    slots = saved(slots.withColumn("slot", numbered), "mix_slots")
    ends = slots.where("pass > passes AND left < block_size").select("source_no", "block", "left")
    inside = Window.partitionBy("source_no").orderBy("spot")
    last = (placed.join(F.broadcast(ends), ["source_no", "block"]).groupBy("source_no", "block", "left", "spot")
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .withColumn("left", F.col("left") - F.sum("size").over(inside) + F.col("size"))
            .where("left > 0 AND left <= size"))
    words = (F.when(2 * F.col("left") >= F.col("size"), F.lit(ALL_WORDS)).otherwise(0) if whole
             else F.expr("left div rows"))
    cuts = last.select("source_no", "block", F.col("spot").alias("cut_spot"), words.alias("cut_words"))
    places = F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("places")
    return saved(slots.join(dealt_quotas(slots, seed), ["source_no", "slot"])
                 .groupBy("source_no", "block", "passes").agg(places)
                 .join(cuts, ["source_no", "block"], "left"), "mix_plan")


# Copies of a document, one per place of its block, with the most words that each may take.
COPIES = f"""transform(places, p -> named_struct('pass', p.pass, 'shard', p.shard, 'words',
    CASE WHEN p.pass <= passes OR cut_spot IS NULL OR spot < cut_spot THEN {ALL_WORDS}
         WHEN spot = cut_spot THEN cut_words ELSE 0 END))"""


def _planned(docs: DataFrame, key: str, text: str, source: str, seed: int,
             whole: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word counts of all documents, and the tables of sources and blocks."""
    sizes = saved(docs.select(
        F.col(_name(key)).alias("key"), _spot(key, text, seed).alias("spot"), F.col(_name(source)).alias("source"),
        F.coalesce(F.expr(f"regexp_count({_name(text)}, '{WORD.replace(chr(92), chr(92) * 2)}')"), F.lit(0))
        .cast("bigint").alias("size")), "mix_sizes")
    sources = saved(source_targets(sizes), "mix_sources")
    return sizes, sources, block_plan(sizes, sources, seed, whole)


def _with_plan(rows: DataFrame, sources: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with source and spot) beside what the mix takes of their block."""
    found = rows.join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    return found.withColumn("block", _block()).join(F.broadcast(plan), ["source_no", "block"], "left")


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
            seed: int = 7, whole: bool = False) -> DataFrame:
    """How much of every document the mix takes, and where its copies go.

    Returns key, size, source_size, target, taken (words, repeats counted) and
    ``copies``: one entry per copy with its pass, output shard and words.  The
    last document of a source is cut where the target is reached; with ``whole``,
    it is taken or left as a whole, whichever ends nearer to the target.
    """
    sizes, sources, plan = _planned(docs, key, text, source, seed, whole)
    copies = F.expr(f"filter(transform(coalesce({COPIES}, array()), c -> named_struct("
                    "'pass', c.pass, 'shard', c.shard, 'words', least(size, c.words))), c -> c.words > 0)")
    return _with_plan(sizes, sources, plan).withColumn("copies", copies).select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.expr("aggregate(copies, 0L, (n, c) -> n + c.words)").alias("taken"), "copies")


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    seed: int = 7, whole: bool = False) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out as it says.

    A document that is taken in part keeps its first words; with ``whole``, none
    is taken in part.  Rows are grouped by shard and shuffled inside it.
    """
    _, sources, plan = _planned(docs, key, text, source, seed, whole)
    rows = docs.where(F.col(_name(text)).rlike(WORD)).select(
        F.struct("*").alias("doc"), _spot(key, text, seed).alias("spot"), F.col(_name(source)).alias("source"))
    blank, value = r"\\x20\\x09-\\x0D", f"doc.{_name(text)}"
    cut = F.expr(f"CASE WHEN copy.words = {ALL_WORDS} THEN {value} ELSE regexp_extract({value}, "
                 f"concat('^(?:[{blank}]*+[^{blank}]++){{1,', copy.words, '}}+'), 0) END")
    copies = (_with_plan(rows, sources, plan).select("doc", "spot", F.explode(F.expr(COPIES)).alias("copy"))
              .where("copy.words > 0").select("doc", "spot", "copy.shard", "copy.pass", cut.alias("cut")))
    return (copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "spot", "pass"))
            .select(*[F.col("cut").alias(c) if c == text else F.col(f"doc.{_name(c)}") for c in docs.columns]))
