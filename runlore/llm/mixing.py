"""Sample a corpus to target mixture weights with hierarchical token budgets, in pure Spark SQL.

Each node splits its budget among its children by weight, capped at the tokens available in each
child's subtree. A leaf's shortfall is redistributed to its siblings first, and any remainder they
cannot absorb is redistributed to the siblings of its ancestors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage
from runlore.operators.joins import lookup_join

WORD_COUNT = r"regexp_count(text, r'\S+')"


@dataclass(frozen=True)
class Level:
    """One level of the tree: a SQL expression for a document's node name, and sibling weights.

    Weights are looked up by node path (``web/en``), then by node name (``en``), falling back to
    ``default``. A null name is treated as an empty string. A weight of 0 excludes the subtree.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError(f"The weights of {self.name} must not be negative.")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node in ``path`` at this level's 1-based ``depth``."""
        if not self.weights:
            return F.lit(float(self.default))
        entries = chain(*((key, float(weight)) for key, weight in self.weights.items()))
        weight_map = F.create_map(*map(F.lit, entries))
        keys = F.array_join(F.slice("path", 1, depth), "/"), F.element_at("path", depth)
        return F.coalesce(
            *(F.try_element_at(weight_map, key) for key in keys), F.lit(self.default)
        )


@dataclass(frozen=True)
class Mixture:
    """A data mixture: tree ``levels`` from the root, and a budget of ``share`` times total tokens.

    Each document is sampled at most ``max_epochs`` times. ``tokens`` is the SQL expression for a
    document's token count. It defaults to the word count; pass a column name to use stored counts.
    """

    levels: Sequence[Level]
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    tokens: str = WORD_COUNT

    def __post_init__(self) -> None:
        if not self.levels or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs a level, a share of 0 or more and an epoch."
            )

    def quotas(self, documents: DataFrame) -> DataFrame:
        """Return each leaf's ``path``, ``documents`` and ``tokens`` counts, and token ``quota``."""
        return self._quotas(self._measured(documents))

    def select(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch.

        Each leaf contributes its full epochs, then a prefix of the next. Every epoch has its own
        seeded order, given by ``position``. The input row is nested in the ``document`` struct to
        avoid column name collisions, alongside ``path``, ``epoch``, ``n_tokens`` and
        ``used_tokens``. The last two differ only for the document truncated at the end of the
        prefix, so a leaf's ``used_tokens`` sum to its quota.

        Documents with a zero or null token count are never sampled. Duplicate rows each count; they
        tie, and are selected or dropped together, splitting the remaining quota (rounded up).
        """
        measured = self._measured(documents)
        token_counts = stage(measured.drop("document"))
        epoch_exprs = "quota DIV tokens AS epochs", "quota % tokens AS rest"
        positive_quotas = self._quotas(token_counts).filter("quota > 0")
        leaves = stage(positive_quotas.selectExpr("path", "documents", *epoch_exprs))
        cutoffs = self._prefix_ends(token_counts, leaves.filter("rest > 0"))
        sampling_plan = stage(
            leaves.select("path", "epochs").join(cutoffs, "path", "left")
        )

        in_prefix = f"int(coalesce({self._position('epochs')} <= last_position, false))"
        repeats = f"array_repeat(0, int(sign(n_tokens) * (epochs + {in_prefix})))"
        return (
            lookup_join(measured, sampling_plan, ["path"], "identity")
            .selectExpr("*", f"posexplode({repeats}) AS (epoch, filler)")
            .selectExpr("*", f"{self._position('epoch')} AS position")
            .selectExpr(
                *("document", "path", "epoch", "position", "n_tokens"),
                "if(epoch = epochs AND position = last_position, last_tokens, n_tokens)"
                " AS used_tokens",
            )
        )

    def _measured(self, documents: DataFrame) -> DataFrame:
        path_exprs = ", ".join(
            f"coalesce(string({level.name}), '')" for level in self.levels
        )
        return documents.selectExpr(
            "struct(*) AS document",
            f"array({path_exprs}) AS path",
            f"greatest(bigint({self.tokens}), 0L) AS n_tokens",
            "xxhash64(doc_id, text) AS identity",
        )

    def _position(self, epoch_expr: str) -> str:
        return f"xxhash64({self.seed}L, bigint({epoch_expr}), identity)"

    def _quotas(self, token_counts: DataFrame) -> DataFrame:
        agg_exprs = [F.expr("count(*) AS documents"), F.expr("sum(n_tokens) AS tokens")]
        weights = [level.weight(depth) for depth, level in enumerate(self.levels, 1)]
        supply = F.when(
            F.array_min(F.array(*weights)) > 0, F.col("tokens") * self.max_epochs
        )
        leaves = stage(
            token_counts.groupBy("path")
            .agg(*agg_exprs)
            .withColumn("supply", supply.otherwise(0))
        )
        corpus_tokens = leaves.selectExpr("sum(tokens)").first()[0] or 0

        budgets = None
        for depth, weight in enumerate(weights, 1):
            subtrees = leaves.filter("supply > 0").groupBy(
                F.slice("path", 1, depth).alias("path")
            )
            nodes = subtrees.agg(F.sum("supply").alias("supply"))
            nodes = nodes.withColumns(
                {"parent": F.slice("path", 1, depth - 1), "weight": weight}
            )
            if budgets is None:
                nodes = nodes.withColumn(
                    "budget", F.lit(round(self.share * corpus_tokens))
                )
            else:
                nodes = nodes.join(budgets.toDF("parent", "budget"), "parent")
            budgets = _allocate_quotas(nodes)
        return leaves.drop("supply").join(budgets, "path", "left").fillna({"quota": 0})

    def _prefix_ends(self, token_counts: DataFrame, leaves: DataFrame) -> DataFrame:
        """Find the cutoff of each leaf's partial epoch without sorting the leaf in a single task.

        A leaf of n documents is bucketed by position into sqrt(n) slices. The per-slice token
        totals identify the slice that exhausts the quota, and only that slice is sorted.
        """
        positioned = lookup_join(
            token_counts.filter("n_tokens > 0"), leaves, ["path"], "identity"
        )
        positioned = positioned.selectExpr(
            "*", f"{self._position('epochs')} AS position"
        )
        positioned = positioned.selectExpr(
            "*", "floor(position / pow(2, 64) * sqrt(documents)) AS slice"
        )
        cutoff_slices = stage(
            _find_budget_cutoff(positioned, "slice").drop("row_count")
        )
        cutoff_rows = lookup_join(
            positioned.drop("rest"), cutoff_slices, ["path", "slice"], "identity"
        )
        return _find_budget_cutoff(cutoff_rows, "position").selectExpr(
            "path",
            "position AS last_position",
            "(rest + row_count - 1) DIV row_count AS last_tokens",
        )


def _allocate_quotas(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` into child quotas by water-filling and largest remainders.

    Siblings saturate in order of supply per unit weight. For each node, ``level`` is the tokens per
    unit weight the others receive if exactly the preceding siblings are saturated. The true water
    level is the maximum of these candidates.
    """
    sibling_window = "PARTITION BY parent"
    preceding_supply = (
        f"sum(supply) OVER ({sibling_window} ORDER BY supply / weight, path) - supply"
    )
    desc_window = f"{sibling_window} ORDER BY supply / weight DESC, path DESC"
    rank = f"row_number() OVER ({sibling_window} ORDER BY whole = supply, whole - exact, path)"
    unallocated = f"least(budget, sum(supply) OVER ({sibling_window})) - sum(whole) OVER ({sibling_window})"
    return (
        nodes.selectExpr(
            "*",
            f"(budget - ({preceding_supply})) / sum(weight) OVER ({desc_window}) AS level",
        )
        .selectExpr(
            "*", f"least(supply, weight * max(level) OVER ({sibling_window})) AS exact"
        )
        .selectExpr("*", "floor(exact) AS whole")
        .selectExpr("path", f"whole + int({rank} <= {unallocated}) AS quota")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` value that exhausts ``rest`` and the tokens left for it."""
    totals = df.groupBy("path", "rest", order_col).agg(
        F.expr("sum(n_tokens) AS tokens"), F.expr("count(*) AS row_count")
    )
    preceding_tokens = (
        f"sum(tokens) OVER (PARTITION BY path ORDER BY {order_col}) - tokens"
    )
    remaining = totals.withColumn("rest", F.expr(f"rest - ({preceding_tokens})"))
    return remaining.filter("rest BETWEEN 1 AND tokens").drop("tokens")
