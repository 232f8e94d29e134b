"""Mix sources to target weights by pivotal rounding.

Every source is to give a certain number of words, which makes a share of copies
for its documents, such as 1.3 of each. The whole part is taken as it is. The
fractions are rounded in pairs: words move at random from one document to the
other until one of them is taken fully or not at all, which keeps each document's
expected share and the sum of the source. What is left open in a group of
documents goes on to the next level of a tree, so a source of any size ends with
a single open document and misses its target by less than that document's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.operators.ordered import running_total
from tidemark.session import read_table

#: Documents that meet in one group of the tree, on average.
FAN = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, source: str, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """Words that each source gives, from a table with one row per source (``source``, ``source_size``).

    The weights repeat over the sources in the order of their code points, null
    last. A target ends at ``limit`` times the source's size; what lies above goes
    to the other sources by weight. That is the level at which limited and
    unlimited targets together make the total: sources reach their limit in the
    order of limit over weight, so running sums find it in one pass.
    """
    everywhere = Window.orderBy("fill", F.col(source).asc_nulls_last())
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    total = share * F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum("most").over(everywhere.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(everywhere.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
            .withColumn("most", limit * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("level", (total - before) / after)
            # The first source that stays under its limit at its own level sets the level of all that follow.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(Window.partitionBy())["level"])
            .withColumn("target", F.coalesce(F.least("most", F.col("weight") * F.col("level")), F.col("most")))
            .select(source, "source_size", "target"))


def settle_pair(a: Column, b: Column) -> Column:
    """Move words between two open documents until one is settled: struct(settled, open).

    ``p`` is the share taken of a document, ``words`` its size and ``u`` a uniform number of its own.
    """
    have_a, have_b = a["p"] * a["words"], b["p"] * b["words"]
    room_a, room_b = a["words"] - have_a, b["words"] - have_b
    to_a, to_b = F.least(room_a, have_b), F.least(have_a, room_b)
    result = lambda settled, taken, other, words: F.struct(
        settled.withField("p", F.lit(taken)).alias("settled"),
        other.withField("p", F.greatest(F.lit(0.0), F.least(F.lit(1.0), words / other["words"]))).alias("open"))
    return (F.when(b["u"] * (to_a + to_b) < to_b,
                   F.when(room_a <= have_b, result(a, 1.0, b, have_b - room_a)).otherwise(result(b, 0.0, a, have_a + have_b)))
            .otherwise(F.when(have_a <= room_b, result(a, 0.0, b, have_b + have_a)).otherwise(result(b, 1.0, a, have_a - room_b))))


def settle_group(units: Column) -> Column:
    """Fold an array of open documents to struct(settled: array, open: the one that is left).

    With the largest first, the one that is left tends to be small.
    """
    def step(state: Column, unit: Column) -> Column:
        pair = settle_pair(state["open"], unit)
        # Through a one-element array the pair is worked out once and used twice.
        return F.transform(F.array(pair), lambda p: F.struct(
            F.concat(state["settled"], F.array(p["settled"])).alias("settled"), p["open"].alias("open")))[0]

    first = F.struct(F.slice(units, 1, 0).alias("settled"), units[0].alias("open"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), first, step)


def mix_units(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (3, 1, 2),
              share: float = 1.5, limit: float = 2.0, seed: int = 11) -> DataFrame:
    """Copies to take of all equal rows together; parameters as for :func:`mix`.

    There is one row for each distinct (key, text, source): ``key``, ``mark`` (a hash
    of the text), ``source``, ``size``, ``rows``, ``source_size``, ``target``, ``copies``.
    Pairing equal rows with each other settles all but one of them, so only that one
    meets others.
    """
    if not 0 < share <= limit or limit != int(limit) or not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, limit whole, and share between 0 and limit")
    units = keep(docs.select(key, source, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             F.xxhash64(text).alias("mark"))
                 .groupBy(key, source, "size", "mark").agg(F.count("*").alias("rows")), "units")
    sizes = units.groupBy(source).agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(sizes, source, weights, share, limit).withColumnRenamed(source, "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share_of_all = rate * F.col("rows")
    unit = F.struct(F.col("size").cast("double").alias("words"), F.xxhash64(key, "mark", F.lit(seed)).alias("draw"),
                    (F.pmod(F.xxhash64("mark", key, F.lit(seed + 1)), F.lit(1 << 40)) / (1 << 40)).alias("u"),
                    key, "mark", "size", "rows", F.floor(share_of_all).alias("whole"), (share_of_all - F.floor(share_of_all)).alias("p"))
    fixed = [source, "source_size", "target"]
    open_units = (units.join(targets, F.col(source).eqNullSafe(F.col("_source")))
                  .select(*fixed, unit.alias("unit")))
    # Documents without words are settled from the start.
    settled = [open_units.where("unit.words = 0 or unit.p = 0").withColumn("unit", F.col("unit").withField("p", F.lit(0.0)))]
    open_units = open_units.where("unit.words > 0 and unit.p > 0")
    most = sizes.agg(F.max("units")).first()[0] or 0
    level = 0
    while most > 0:
        groups = -(-most // FAN)
        group = F.pmod(F.xxhash64("unit.draw", F.lit(level)), F.lit(groups))
        folded = keep(open_units.groupBy(*fixed, group.alias("group")).agg(settle_group(F.sort_array(F.collect_list("unit"), asc=False)).alias("out")), "mix")
        settled.append(folded.select(*fixed, F.explode("out.settled").alias("unit")))
        open_units = folded.select(*fixed, F.col("out.open").alias("unit"))
        most, level = (0 if groups == 1 else groups), level + 1
    # The last open document of a source is taken with the chance that is left to it.
    settled.append(open_units.withColumn("unit", F.col("unit").withField("p", (F.col("unit.u") < F.col("unit.p")).cast("double"))))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(F.col(f"unit.{key}").alias(key), F.col("unit.mark").alias("mark"), source, "unit.size", "unit.rows", "source_size",
                      "target", (F.col("unit.whole") + F.col("unit.p")).cast("long").alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (3, 1, 2),
        share: float = 1.5, limit: float = 2.0, seed: int = 11) -> DataFrame:
    """How often to take each document: ``key``, ``mark``, ``source``, ``size``, ``rows``, ``source_size``, ``target``, ``copies``.

    ``rows`` says how many equal rows (in key, text and source) are taken ``copies``
    times each; where equal rows are not all taken equally often, there are two such
    entries. ``mark`` is a hash of the text. Size counts words; a null text has none.
    Random numbers come from hashes of key, text and ``seed``, so a rerun takes the
    same documents. An empty table gives an empty result. Other columns are not read.
    """
    units = mix_units(docs, key, text, source, weights, share, limit, seed)
    each, once_more = F.floor(F.col("copies") / F.col("rows")), F.col("copies") % F.col("rows")
    parts = F.array(F.struct((F.col("rows") - once_more).alias("rows"), each.alias("copies")),
                    F.struct(once_more.alias("rows"), (each + 1).alias("copies")))
    return (units.withColumn("part", F.explode(F.filter(parts, lambda part: part["rows"] > 0)))
            .select(key, "mark", source, "size", "part.rows", "source_size", "target", F.col("part.copies").cast("int").alias("copies")))


def repeat_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were."""
    unit = ["_key", "_mark", "_source"]
    copies = keep(mix_units(docs, key, text, source).where("copies > 0")
                  .select(F.col(key).alias("_key"), F.col("mark").alias("_mark"), F.col(source).alias("_source"), "rows", "copies"), "copies")
    same = (docs[key].eqNullSafe(copies["_key"]) & (F.xxhash64(docs[text]) == copies["_mark"])
            & docs[source].eqNullSafe(copies["_source"]))
    taken = docs.join(copies, same).select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), *(copies[c] for c in copies.columns))
    if not copies.where("rows > 1").isEmpty():
        # Rows that are equal in all columns are counted, so that the copies of a unit can be dealt out in order.
        versions = (taken.groupBy(*unit, "rows", "copies", F.xxhash64(F.to_json("doc")).alias("version"))
                    .agg(F.first("doc").alias("doc"), F.count("*").alias("n")))
        versions = running_total(versions, unit, ["version"], "n", F.shiftright("version", 54), "until")
        once_more = F.greatest(F.lit(0), F.least("n", F.col("copies") % F.col("rows") - (F.col("until") - F.col("n"))))
        taken = versions.withColumn("copies", F.floor(F.col("copies") / F.col("rows")) * F.col("n") + once_more)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    taken = mix(read_table(spark, base_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", F.col("target").cast("double"),
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
                        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("_")).drop("_")
