"""Mix documents of many sources to target weights.

Sources form a tree, such as domain, language, source. A token budget goes down
the tree in proportion to the nodes' weights. A node that has too little text
gives its surplus to its siblings; only what they cannot use either goes to
other branches. Every leaf then takes whole passes over its documents and the
first part of one more pass, each pass in an order of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.store import stored
from sluice.llm.tokens import count_tokens

# A leaf's documents are summed in this many ranges of their order.
_RANGE_BITS = 12


def _range_of(place: str):
    return F.shiftright(place, 64 - _RANGE_BITS)


def share_budget(nodes: DataFrame, parent: Sequence[str], budget: str = "parent_budget") -> DataFrame:
    """Split each parent's budget among its children by weight, none above its capacity.

    ``nodes`` has ``weight``, ``capacity`` and the parent's ``budget``. Children
    that would exceed their capacity get exactly that, and the rest is shared by
    weight among the others. Adds ``budget``.
    """
    by_fill = Window.partitionBy(*parent).orderBy("fill")
    whole = Window.partitionBy(*parent)
    rest = F.sum("weight").over(whole) - F.sum("weight").over(by_fill)
    full = F.sum("capacity").over(by_fill) + F.col("fill") * rest <= F.col(budget)
    left = F.col(budget) - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(whole), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return (nodes.withColumn("fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
            .where("fill is not null").withColumn("full", full)
            .withColumn("budget", F.when(F.col("full"), F.col("capacity"))
                        .otherwise(left * F.col("weight") / open_weight)).drop("fill", "full", budget))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: DataFrame, budget: float) -> DataFrame:
    """Send ``budget`` tokens down the tree to the ``leaves``, which have a ``capacity``.

    ``weights`` has ``path`` (names from the top, joined by "/") and
    ``weight``; a node that it does not list weighs 1, and one with weight 0
    gets nothing.
    """
    for depth in range(1, len(levels) + 1):
        unwanted = weights.where("weight <= 0").select(F.col("path").alias("_path"))
        leaves = leaves.join(unwanted, F.concat_ws("/", *levels[:depth]) == F.col("_path"), "left_anti")
    parents = leaves.agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("path", F.concat_ws("/", *path)).join(weights, "path", "left")
                 .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(1.0))))
        parents = parents.select(*path[:-1], F.col("budget").alias("parent_budget"))
        nodes = nodes.join(parents, path[:-1]) if depth > 1 else nodes.crossJoin(parents)
        parents = share_budget(nodes, path[:-1]).select(*path, "budget")
    return parents


def mix_sources(documents: DataFrame, levels: Sequence[str], weights: DataFrame, budget: float | None = None,
                max_epochs: int = 4, seed: int = 0, tokens=None) -> DataFrame:
    """Choose how often each document is used so that sources meet their target weights.

    ``levels`` are the tree's columns from the top; a null counts as an empty
    name. ``budget`` is in tokens, by default all tokens of the documents, and
    ``tokens`` an expression for a document's tokens; without it, those of
    ``text`` are counted. No document is used more than ``max_epochs`` times.

    Returns the used documents with all their columns and ``epochs``, the
    number of times to use them; a column of that name is replaced. Repeated
    rows are all used equally often. An empty table gives none.
    """
    documents = documents.drop("epochs")
    names = [f"_level{i}" for i in range(len(levels))]
    tagged = documents.select(
        "*", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_place"))
    sizes = (count_tokens(tagged.select(*names, "_place", "text"), "_tokens") if tokens is None
             else tagged.select(*names, "_place", tokens.alias("_tokens")))
    sizes = stored(sizes, "token-counts")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("_tokens").cast("double").alias("tokens")), "leaf-tokens").withColumn(
        "capacity", F.col("tokens") * max_epochs)
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = stored(leaf_budgets(leaves, names, weights, budget).join(leaves, names)
                     .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
                     .withColumn("part", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens"))),
                     "leaf-budgets")

    # Only the order of the pass after the whole ones matters. Its seed is its number.
    turn = F.xxhash64("_place", "whole").alias("_turn")
    ordered = stored(sizes.join(budgets, names).select(*names, turn, "_tokens"), "last-epoch")
    ranges = stored(ordered.groupBy(*names, _range_of("_turn").alias("_range")).agg(F.sum("_tokens").alias("_tokens")),
                    "token-ranges")
    # The range in which the pass ends, then the document.
    before = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_range")) - F.col("_tokens")
    last = stored(ranges.withColumn("before", before).join(budgets, names)
                  .where("before <= part and part < before + _tokens")
                  .select(*names, "_range", "whole", F.expr("part - before").alias("part")), "last-ranges")
    running = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_turn"))
    ends = (ordered.join(last, names)
            .where(_range_of("_turn") == F.col("_range")).withColumn("running", running)
            .where("running <= part").groupBy(*names).agg(F.max("_turn").alias("end")))
    plan = stored(last.join(ends, names, "left").select(*names, "whole", "_range", "end"), "mix-plan")
    once_more = (_range_of("_turn") < F.col("_range")) | F.coalesce(F.col("_turn") <= F.col("end"), F.lit(False))
    return (tagged.join(plan, names).withColumn("_turn", turn)
            .withColumn("epochs", F.col("whole") + once_more.cast("int"))
            .where("epochs > 0").select(*documents.columns, "epochs"))


# Target weights of the document mix: half English, the rest shared by the
# other languages; the largest source counts as two others.
DOCUMENT_WEIGHTS = {"web": 2.0, "web/en": 3.0, "web/en/src0": 2.0, "curated/en": 2.0}


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the domain of a document's source: every fourth numbered source is curated, the others are web."""
    curated = F.expr("try_cast(regexp_extract(source, '([0-9]+)$', 1) as int) % 4 = 3")
    return documents.withColumn("domain", F.when(curated, "curated").otherwise("web"))


def mix_documents(spark, documents: DataFrame, tables_dir: str, tokens=None) -> DataFrame:
    """Mix documents by domain, language and source to the target weights."""
    weights = spark.range(1).select(F.explode(F.create_map(
        *(F.lit(x) for item in DOCUMENT_WEIGHTS.items() for x in item))).alias("path", "weight"))
    return mix_sources(with_domain(documents), ["domain", "lang", "source"], weights, tokens=tokens)


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How often to use each document so that the training mix meets the target weights."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    counted = stored(count_tokens(documents), "document-tokens")
    return mix_documents(spark, counted, tables_dir, F.col("tokens")).select(
        "doc_id", "domain", "lang", "source", "tokens", "epochs")
