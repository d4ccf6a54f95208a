"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

The procedure is "Learn then Test" (Angelopoulos et al., 2021). In each stratum, a third of the labelled
documents are used to build increasingly strict candidate cutoff sets. The rest are held out for an exact binomial
test of each candidate. Candidates are tested in a fixed sequence and the significance level is split equally across
strata (Bonferroni), so the bound holds for all passing candidates simultaneously and any of them may be chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.tails import binomial_cdf
from feedpulse.llm.tables import resolve_labels
from feedpulse.llm.text_statistics import STATISTICS, text_statistics
from feedpulse.operators.joins import Lookup, cross_join_values, join_lookup
from feedpulse.scratch import materialize_to_parquet

# Rejects very short or highly repetitive texts in every stratum, regardless of the labels.
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule caps a percentage, defined by a (numerator, denominator) pair of counts.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutter": ("n_stutters", "n_words"),
    "non_words": ("n_words - n_letter_words", "n_words"),
    "shouting": ("n_upper_words", "n_words"),
    "keyword_list": ("n_words - n_short_words", "n_words"),
}
NO_LIMIT = 100

# One penalty level per candidate, loosest first. At level n a cutoff must reject 4**n bad documents for each good
# one it rejects, and a good document within 2**n - 1 percentage points of the cutoff counts as rejected.
_FALSE_REJECTION_PENALTIES = (5, 4, 3, 2, 1, 0)


@dataclass(frozen=True)
class FalseRejectionBound:
    """Caps the false rejection rate at ``false_rejection`` in all strata at once, with probability ``confidence``.

    The bound covers documents that pass the base rule, and assumes the labelled ones are an independent sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``broken_rules`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``label``, 1 for good. Null and empty texts fail the base rule. Null is treated as
    its own stratum. A stratum with too few labels for any candidate to pass uses only the base rule.
    A value equal to its cutoff passes. Duplicate rows are each evaluated, and other columns are ignored.
    """
    doc_stats = materialize_to_parquet(
        compute_document_statistics(docs, stratum), "text-statistics"
    )
    verdicts = _judge(doc_stats, calibrate_cutoffs(doc_stats, labels, guarantee))
    return verdicts.select("doc_id", *STATISTICS, "base_failed", "kept", "broken_rules")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return the rows that :func:`quality_verdicts` marks as ``kept``, with all their columns.

    Texts are scanned once to calibrate and once to filter, which is cheaper than a shuffle join with the verdicts.
    If the labelled ids are few enough to broadcast, the first pass computes statistics only for those documents.
    """
    labelled_ids = Lookup(resolve_labels(labels).select("doc_id"))
    calibration_docs = (
        labelled_ids.join(docs, ["doc_id"], "left_semi")
        if labelled_ids.is_small()
        else docs
    )
    cutoffs = calibrate_cutoffs(
        compute_document_statistics(calibration_docs, stratum), labels, guarantee
    )
    return (
        _judge(
            compute_document_statistics(docs, stratum, F.struct("*").alias("row")),
            cutoffs,
        )
        .filter("kept")
        .select("row.*")
    )


def compute_document_statistics(
    docs: DataFrame, stratum: str, *extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, the text statistics and ``stratum``, which is JSON-encoded to give a null-safe join key."""
    stratum_key = F.to_json(F.array(stratum)).alias("stratum")
    doc_stats = docs.select(
        "doc_id", stratum_key, *extra_cols, text_statistics("text").alias("statistics")
    )
    return doc_stats.select("*", "statistics.*").drop("statistics")


def calibrate_cutoffs(
    doc_stats: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Select the passing candidate with the fewest held-out errors for each stratum that has one.

    ``doc_stats`` comes from :func:`compute_document_statistics`. The result has a ``max_<rule>`` percentage per rule,
    the held-out counts and the ``p_value`` for the null hypothesis that the false rejection rate exceeds the bound.
    """
    percentages = [_percentage(rule).alias(rule) for rule in RULES]
    eligible = (
        doc_stats.filter(~F.expr(BASE_RULE))
        .select("doc_id", "stratum", *percentages)
        .distinct()
    )
    labelled = materialize_to_parquet(
        eligible.join(resolve_labels(labels), "doc_id"), "labelled-statistics"
    )
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    trials = join_lookup(
        labelled.filter(~is_train),
        _build_candidate_cutoffs(labelled.filter(is_train)),
        ["stratum"],
    )

    is_good = F.col("label") == 1
    is_rejected = F.size(_violated_rules({rule: F.col(rule) for rule in RULES})) > 0
    outcomes = trials.groupBy(
        "stratum", "caution", *(f"max_{rule}" for rule in RULES)
    ).agg(
        F.count_if(is_good).alias("good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
    )
    alpha = (1 - guarantee.confidence) / max(
        1, labelled.select("stratum").distinct().count()
    )
    p_value = binomial_cdf(
        F.col("good_rejected"), F.col("good"), F.lit(guarantee.false_rejection)
    )
    window = Window.partitionBy("stratum")
    return (
        # Fixed-sequence testing: go from the loosest candidate to the strictest and stop at the first failure.
        outcomes.withColumn("p_value", p_value)
        .withColumn("p_value", F.max("p_value").over(window.orderBy(F.desc("caution"))))
        .filter(F.col("p_value") <= alpha)
        .withColumn(
            "place",
            F.row_number().over(
                window.orderBy(F.expr("good_rejected + bad_kept"), F.desc("caution"))
            ),
        )
        .filter("place = 1")
        .drop("place", "caution")
    )


def _build_candidate_cutoffs(labelled: DataFrame) -> DataFrame:
    """Find each rule's highest-gain cutoff per stratum and penalty level, midway between observed values."""
    percentages = labelled.unpivot(["stratum", "label"], list(RULES), "rule", "share")
    with_margin = F.expr(
        f"least(share + label * (shiftleft(1, caution) - 1), {NO_LIMIT}) AS share"
    )
    histogram = (
        cross_join_values(
            percentages.groupBy(*percentages.columns).count(),
            "caution",
            _FALSE_REJECTION_PENALTIES,
        )
        .groupBy("stratum", "rule", "caution", with_margin)
        .agg(F.sum(F.expr("count * if(label = 1, -pow(4, caution), 1)")).alias("worth"))
    )
    window = Window.partitionBy("stratum", "rule", "caution").orderBy("share")
    gain = F.sum("worth").over(window.rowsBetween(1, Window.unboundedFollowing))
    midpoint = F.floor((F.col("share") + F.lead("share").over(window)) / 2)
    candidates = histogram.withColumn(
        "option",
        F.struct(
            F.coalesce(gain, F.lit(0)),
            F.coalesce(midpoint, F.lit(NO_LIMIT)).alias("cutoff"),
        ),
    )
    return candidates.groupBy("stratum", "caution").agg(
        *(
            F.max(F.when(F.col("rule") == rule, F.col("option")))["cutoff"].alias(
                f"max_{rule}"
            )
            for rule in RULES
        )
    )


def _judge(doc_stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    violations = _violated_rules({rule: _percentage(rule) for rule in RULES})
    return (
        join_lookup(doc_stats, cutoffs, ["stratum"], "left")
        .withColumns({"base_failed": F.expr(BASE_RULE), "broken_rules": violations})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def _percentage(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"ceil(100 * ({numerator}) / greatest({denominator}, 1))")


def _violated_rules(percentages: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(pct > F.col(f"max_{rule}"), rule)
                for rule, pct in percentages.items()
            )
        )
    )
