"""Mixing sources to target weights.

A token budget flows down a tree, for example domain, language, source.  At
each node it is split by weight among the children, none of which gets more
than it can supply.  What a child cannot use goes to its siblings; only what
the whole group cannot use reaches the ancestors' other branches.  Each leaf
then takes documents in a seeded order until its budget is spent, starting a
new order for every further pass over its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkpulse.llm.tables import stored, text_of

# Each leaf's documents are summed in this many slices of the seeded order;
# only the slice where the budget runs out is ordered document by document.
SLICES = 4096
# Files of a table with a row per leaf: few, so that its size on disk tells how small it is.
LEAF_FILES = 8


def count_words(text_col: str = "text") -> F.Column:
    """Number of words of a text, a cheap measure of its tokens."""
    return F.size(F.array_remove(F.split(text_of(text_col), r"\s+"), "")).cast("long")


def split_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to children with ``parent_budget``, ``weight`` and ``supply``.

    Children that supply least for their weight are filled first; the rest
    share what is left by weight.
    """
    by_ratio = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "node")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*parent)
    shared = children.withColumn("level", (F.col("parent_budget") - F.coalesce(F.sum("supply").over(before), F.lit(0)))
                                 / F.sum("weight").over(after))
    shared = shared.withColumn("full", F.col("supply") <= F.col("level") * F.col("weight"))
    # The first child that is not full sets the level for all that follow.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("supply") / F.col("weight"), F.col("node"), F.col("level"))))
    return (shared.withColumn("level", level.over(whole)["level"])
            .withColumn("budget", F.when(F.col("full"), F.col("supply").cast("double"))
                        .otherwise(F.col("level") * F.col("weight"))).drop("level", "full"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float,
                 epochs: int) -> DataFrame:
    """Budget of every leaf; ``leaves`` has the level columns and ``tokens``.

    ``weights`` maps a node, written as its path with slashes, to its weight
    among its siblings (1 if not given).  Nodes without a weight above 0 get
    nothing, and their siblings share their part.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None

    def weight(path: list[str]) -> F.Column:
        return F.coalesce(F.get(F.array(table[F.concat_ws("/", *path)]), F.lit(0)), F.lit(1.0)) if weights else F.lit(1.0)

    for depth in range(1, len(levels) + 1):
        leaves = leaves.filter(weight(levels[:depth]) > 0)
    node_budgets = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(epochs)).alias("supply"))
        nodes = nodes.withColumn("node", F.concat_ws("/", *path)).withColumn("weight", weight(path))
        if node_budgets is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(budget))).withColumn("root", F.lit(0))
            node_budgets = split_budget(nodes, ["root"])
        else:
            above = node_budgets.select(*path[:-1], F.col("budget").alias("parent_budget"))
            node_budgets = split_budget(nodes.join(above, path[:-1]), path[:-1])
        node_budgets = node_budgets.select(*path, "budget")
    return node_budgets


def mix_sources(spark: SparkSession, docs: DataFrame, levels: dict[str, F.Column], weights: dict[str, float],
                budget_share: float = 1.0, epochs: int = 4, seed: int = 7, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents of the mixture with all their columns, and ``copies``, how often each is used.

    ``levels`` names the tree's levels from the top, with an expression over
    ``docs`` for each.  The budget is ``budget_share`` of all words.  No leaf
    repeats its documents more than ``epochs`` times, so a corpus that is too
    small for the budget yields less.  A null level value is a branch of its
    own (the empty name).  Null and empty texts cost nothing and are never
    drawn.  A leaf stops with the document that reaches its budget.  Rows that
    repeat an id are drawn together.  ``copies`` replaces a column of that name.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    keys = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for name, level in zip(names, levels.values())]
    sizes = stored(spark, docs.select(F.col(id_col).alias("doc_id"), *keys, count_words(text_col).alias("tokens")),
                   "mixture-sizes").filter("tokens > 0")
    leaves = stored(spark, sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixture-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, budget_share * total, epochs)
    plan = stored(spark, leaves.join(budgets, names).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("passes"),
        (F.col("budget") % F.col("tokens")).alias("rest")).coalesce(LEAF_FILES), "mixture-plan")

    def place(key: str) -> F.Column:
        """Place of a document in the order of its leaf's last pass."""
        return F.xxhash64(F.lit(seed), F.col("passes"), F.col(key))

    slice_of = F.shiftrightunsigned("place", 64 - (SLICES - 1).bit_length())
    # An unsigned slice number orders negative places last, so places are compared in that order too.
    order = [slice_of, F.col("place")]
    # The tables of leaves are stored, so Spark knows their size and broadcasts them only if they are small.
    placed = sizes.join(plan, names).withColumn("place", place("doc_id"))
    so_far = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last_slice = stored(spark, placed.groupBy(*names, "rest", slice_of.alias("slice")).agg(F.sum("tokens").alias("sum"))
                        .withColumn("before", F.coalesce(F.sum("sum").over(so_far), F.lit(0)))
                        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("sum") >= F.col("rest")))
                        .select(*names, "slice", "before").coalesce(LEAF_FILES), "mixture-slices")
    in_slice = Window.partitionBy(*names).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.join(last_slice, names).filter(slice_of == F.col("slice"))
            .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(in_slice), F.lit(0)))
            .filter(F.col("start") < F.col("rest"))
            .groupBy(*names).agg(F.max(F.struct(*[c.alias(f"p{i}") for i, c in enumerate(order)])).alias("end")))
    limits = stored(spark, plan.join(ends, names, "left").select(*names, "passes", "end").coalesce(LEAF_FILES), "mixture-limits")
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "copies"]).alias("row"),
                         F.col(id_col).alias("_id"), *keys).filter(text_of(f"row.{text_col}").rlike(r"\S"))
    drawn = packed.join(limits, names).withColumn("place", place("_id"))
    in_last_pass = F.coalesce(F.struct(*[c.alias(f"p{i}") for i, c in enumerate(order)]) <= F.col("end"), F.lit(False))
    return (drawn.select("row.*", (F.col("passes") + in_last_pass.cast("int")).alias("copies"))
            .filter("copies > 0"))
