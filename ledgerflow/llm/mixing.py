"""Mix sources to target weights using only DataFrame functions.

Each source gets a word budget, which is filled with as many full epochs as fit. The remainder comes from weighted
sampling without replacement (Efraimidis and Spirakis): every document gets an exponentially distributed key, divided
by its quality weight, and documents are selected in ascending key order until the budget is met.

Only sizes and keys are sorted, and no single task sorts a whole source or the source list; see `operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import sum_after, sum_before, with_running
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize, materialize_with_count

_WORD = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including the null source, get `default_weight`."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default_weight)))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_running(
            flagged, [], ["unnamed", "source"], place=sum_before(F.lit(1))
        )
        weight = F.get(
            F.lit([float(weight) for weight in pattern]),
            (F.col("place") % len(pattern)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def lexical_diversity() -> Column:
    """Return Herdan's C, the logarithmic type-token ratio, as a model-free quality weight."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(_extract_words()))),
        F.log1p(F.size(_extract_words())),
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing documents with `doc_id, source, text` columns.

    `budget` times the total word count is split across sources by `weights`. Each source is capped at `max_epochs`
    times its own size, and the excess is redistributed to the others. `quality` is any expression over a document's
    columns; documents where it is null, NaN or non-positive are sampled last. The mix is deterministic for a `seed`.
    """

    weights: Weights
    quality: Column | float = 1.0
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source, copies` for each row. Sizes are word counts.

        Documents are never split, so a source misses its target by at most half a document. A null text has size 0,
        and a text without words is never selected. Null is treated as a regular source. Duplicate rows each count.
        """
        selected_words = (F.col("size") * F.col("copies")).alias("taken")
        return self._allot(documents).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            "source",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row with all its columns as many times as `plan` specifies.

        The plan is reduced to one cutoff per source, the last sampled key. Each document's key is recomputed and
        compared with that cutoff to avoid shuffling the texts. Duplicates of the cutoff row are ranked in an extra
        pass, which runs only if the budget ends partway through them.
        """
        sampled_key = F.when(F.col("is_sampled"), F.col("key"))
        by_draw = self._allot(documents).groupBy("source", "epochs", "draw")
        is_split = (F.count(sampled_key) < F.count("*")).alias("is_split")
        sample_counts = by_draw.agg(
            F.max(sampled_key).alias("key"),
            F.count(sampled_key).alias("rows"),
            is_split,
        )
        last_sampled = F.max(
            F.when(F.col("rows") > 0, F.struct("key", "draw", "rows", "is_split"))
        ).alias("last")
        cutoffs, split_count = materialize_with_count(
            sample_counts.groupBy("source", "epochs").agg(last_sampled),
            F.col("last.is_split"),
        )
        non_empty_docs = documents.filter(F.col("text").rlike(_WORD))
        keyed = non_empty_docs.select(F.struct("*").alias("document"), *self._keys())
        rows = lookup_join(keyed, cutoffs, ["source"], ["draw"])

        is_tied = F.col("draw").eqNullSafe(F.col("last.draw")) & F.col("last.is_split")
        is_within_cutoff = F.struct("key", "draw") <= F.struct("last.key", "last.draw")
        flagged = rows.filter(~is_tied).select(
            "document", "epochs", is_within_cutoff.eqNullSafe(True).alias("is_sampled")
        )
        if split_count:
            tied = materialize(
                rows.filter(is_tied)
                .drop("key")
                .withColumn("row", F.monotonically_increasing_id())
            )
            tied = with_running(tied, ["source"], ["row"], place=sum_before(F.lit(1)))
            flagged = flagged.union(
                tied.select("document", "epochs", F.col("place") < F.col("last.rows"))
            )
        return flagged.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("document.*")

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "text")

    def _keys(self) -> list[Column]:
        uniform = (F.shiftrightunsigned(self._draw(), 12) + 0.5) / float(1 << 52)
        quality = F.greatest(
            F.nanvl(F.lit(self.quality).cast("double"), F.lit(0.0)), F.lit(1e-100)
        )
        return [
            F.col("source"),
            (-F.log(uniform) / quality).alias("key"),
            self._draw().alias("draw"),
        ]

    def _allot(self, documents: DataFrame) -> DataFrame:
        size = F.size(_extract_words()).cast("long").alias("size")
        row_id = F.monotonically_increasing_id().alias("row")
        keyed = materialize(documents.select("doc_id", size, *self._keys(), row_id))
        sources = materialize(
            keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        running_totals = with_running(
            keyed, ["source"], ["key", "draw", "row"], ahead=sum_before(F.col("size"))
        )
        rows = lookup_join(
            running_totals,
            self._targets(sources),
            ["source"],
            ["row"],
            measured_on=keyed,
        )

        size = F.col("size")
        epochs = F.floor(F.try_divide("target", "source_size"))
        fits_budget = F.col("ahead") + size / 2 <= F.col("target") - epochs * F.col(
            "source_size"
        )
        rows = rows.withColumns(
            {"epochs": epochs, "is_sampled": (size > 0) & fits_budget}
        )
        return rows.withColumn("copies", F.when(size > 0, _copy_count()).otherwise(0))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute `source, source_size, target` by water-filling all sources to a common level of words per weight.

        Sources hit their caps in ascending order of cap / weight. For each source, assuming all earlier ones are capped
        gives a lower bound on the level. One of these bounds is exact, so the level is their maximum.
        """
        weight = F.greatest("weight", F.lit(0.0))
        cap = F.col("source_size") * self.max_epochs
        sources = materialize(
            self.weights(sources).withColumn("full_at", F.try_divide(cap, weight))
        )
        running_totals = with_running(
            sources.filter(weight > 0),
            [],
            ["full_at", "source"],
            filled=sum_before(cap),
            later=sum_after(weight),
        )
        word_budget = sources.agg(F.sum("source_size")).scalar() * self.budget
        levels = running_totals.select(
            ((word_budget - F.col("filled")) / (weight + F.col("later"))).alias("level")
        )
        level = F.coalesce(levels.agg(F.max("level")).scalar(), F.lit(0.0))
        target = F.least(cap.cast("double"), level * weight)
        return materialize(
            sources.select("source", "source_size", target.alias("target"))
        )


def _copy_count() -> Column:
    return (F.col("epochs") + F.col("is_sampled").cast("int")).cast("int")


def _extract_words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD), 0)
