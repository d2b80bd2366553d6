"""Match uncoded bill lines to receipt lines using a model of how staff reword item names.

Lines with similar names form candidate pairs. A logistic regression predicts the match probability
from name similarity and quantity and price equality. It is trained on coded lines, with the codes
excluded from the features.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.identifiers import article_code
from tallybook.functions.logic import first_matching_case
from tallybook.operators.joins import lookup_join, filter_by_batch_keys, union_all
from tallybook.operators.sales import POOL_KEY, Sales
from tallybook.reports.name_similarity import (
    MIN_SIMILARITY,
    learn_lexicon,
    compute_name_weights,
    find_similar_in_small_pools,
    similar_names,
)
from tallybook.session import run_concurrently
from tallybook.sources.scratch import checkpoint, materialize

# Above this many lines per pool, an inverted word index is cheaper than comparing all pairs.
CROWDED_LINES = 1024

_FEATURES = ["similarity", "same_qty", "same_price"]
_LINE_COLUMNS = [*POOL_KEY, "item_name", "qty", "price"]
# Match keys for a line: quantity and price, either one, or neither. Null is a wildcard.
_MATCH_KEYS_EXPR = """array_distinct(transform(sequence(0, 3), which ->
    struct(if(which < 2, qty, NULL) AS qty, if(which % 2 = 0, price, NULL) AS price)))"""


@dataclass(frozen=True)
class NameMatcher:
    """A fitted model for matching bill lines to receipt lines.

    Attributes:
        lexicon: output of ``name_similarity.learn_lexicon``.
        log_odds: the fitted regression as an expression over a candidate pair's features, or None
            if the training data lacked positive or negative examples.
        min_similarity: minimum weighted Jaccard similarity between the names of a candidate pair.
    """

    lexicon: DataFrame
    log_odds: Column | None
    min_similarity: float = MIN_SIMILARITY

    @classmethod
    def fit(
        cls,
        bill_lines: DataFrame,
        receipt_lines: DataFrame,
        min_similarity: float = MIN_SIMILARITY,
    ) -> "NameMatcher":
        """Fit a matcher on the lines that have an article code, ignoring leading spaces."""
        coded_bill_lines, coded_receipt_lines = (
            lines.withColumn("code", article_code(F.ltrim("item_name"))).filter(
                "code IS NOT NULL"
            )
            for lines in (bill_lines, receipt_lines)
        )
        lexicon = checkpoint(learn_lexicon(coded_bill_lines, coded_receipt_lines))
        log_odds = _fit_log_odds(
            _build_candidate_features(
                coded_bill_lines, coded_receipt_lines, lexicon, min_similarity
            )
        )
        return cls(lexicon, log_odds, min_similarity)

    def match(self, bill_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
        """Match each distinct bill line to its most probable receipt line, ignoring article codes.

        ``verdict`` is ``matched``, or the reason no match was found: ``no_receipt`` for the order,
        or ``no_similar_name``. An ``untrained`` matcher falls back to the most similar name and
        leaves ``probability`` null.
        """
        candidate_receipt_lines = filter_by_batch_keys(
            receipt_lines, bill_lines, *POOL_KEY
        )
        log_odds = (
            F.lit(None).cast("double") if self.log_odds is None else self.log_odds
        )
        negated_score = F.negative(F.coalesce("probability", "similarity")).alias(
            "doubt"
        )
        candidate = F.struct(
            negated_score, "item_id", "fiscal_name", "similarity", "probability"
        )
        best_matches = (
            _build_candidate_features(
                bill_lines, candidate_receipt_lines, self.lexicon, self.min_similarity
            )
            .withColumn("probability", F.round(1 / (1 + F.exp(-log_odds)), 6))
            .groupBy(F.struct(*_LINE_COLUMNS).alias("line"))
            .agg(F.min(candidate).alias("best"))
        )
        verdict = first_matching_case(
            "matched",
            no_receipt=F.isnull("offers"),
            no_similar_name=F.isnull("best"),
            untrained=F.isnull("best.probability"),
        )
        bill_columns = [name for name in bill_lines.columns if name not in POOL_KEY]
        lines_with_matches = lookup_join(
            bill_lines.withColumn("line", F.struct(*_LINE_COLUMNS)),
            best_matches,
            "line",
        )
        return (
            lookup_join(
                lines_with_matches,
                candidate_receipt_lines.groupBy(POOL_KEY).count(),
                *POOL_KEY,
            )
            .groupBy(bill_columns)
            .agg(F.min("best").alias("best"), F.max("count").alias("offers"))
            .select(*bill_columns, "best.*", verdict.alias("verdict"))
            .drop("doubt")
        )


def match_uncoded_lines(
    sales: Sales, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each distinct uncoded bill line of a notified order with its best match."""
    bill_lines, receipt_lines = prepare_lines_for_matching(sales)
    matcher = NameMatcher.fit(bill_lines, receipt_lines, min_similarity)
    return matcher.match(bill_lines.filter("code IS NULL"), receipt_lines).drop("code")


def prepare_lines_for_matching(sales: Sales) -> list[DataFrame]:
    """Materialize the named bill lines and the receipt lines for reuse across matcher passes."""
    bill_lines = sales.bill_lines().select(
        "order_id", "bill_no", "item_no", *_LINE_COLUMNS, "code"
    )
    receipt_lines = sales.receipt_lines().select(*_LINE_COLUMNS, "code", "item_id")
    return run_concurrently(
        bill_lines.sparkSession,
        lambda: materialize(bill_lines.filter("item_name IS NOT NULL")),
        lambda: materialize(receipt_lines),
    )


def _build_candidate_features(
    bill_lines: DataFrame,
    receipt_lines: DataFrame,
    lexicon: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Build features for each distinct bill line and its best receipt lines per similar name.

    A name can occur with any number of quantities and prices. Matching on these never lowers the
    score, so only the first line per match key (both, either or neither) is looked up.
    """
    sides = [
        bill_lines.select(*_LINE_COLUMNS, "code"),
        receipt_lines.select(*_LINE_COLUMNS, "code", "item_id"),
    ]
    pool_sizes = union_all(sides).groupBy(POOL_KEY).count()
    large_pools, weights = run_concurrently(
        bill_lines.sparkSession,
        lambda: materialize(pool_sizes.filter(F.col("count") > CROWDED_LINES)),
        lambda: materialize(compute_name_weights(union_all(sides), lexicon)),
    )
    pairs = []
    if not large_pools.isEmpty():
        large_pool_sides = (
            lines.join(large_pools, POOL_KEY, "left_semi") for lines in sides
        )
        pairs.append(_pairs_in_large_pools(*large_pool_sides, lexicon, min_similarity))
        sides = [lines.join(large_pools, POOL_KEY, "left_anti") for lines in sides]
    weighted_sides = (lines.join(weights, "item_name") for lines in sides)
    pairs.append(_pairs_in_small_pools(*weighted_sides, min_similarity))
    return union_all(pairs).selectExpr(
        *_LINE_COLUMNS,
        "other.item_id",
        "fiscal_name",
        "similarity",
        "int((qty = other.qty) IS TRUE) AS same_qty",
        "int((price = other.price) IS TRUE) AS same_price",
        "int(ltrim('0', code) = ltrim('0', other.code)) AS label",
    )


def _pairs_in_small_pools(
    bill_lines: DataFrame, receipt_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair bill lines with candidate receipt lines (``other``), shuffling each side once."""
    distinct_bill_lines = bill_lines.repartition(*POOL_KEY).dropDuplicates(
        [*_LINE_COLUMNS, "code"]
    )
    receipt_lines_by_name = (
        receipt_lines.repartition(*POOL_KEY)
        .groupBy(*POOL_KEY, F.col("item_name").alias("fiscal_name"))
        .agg(
            F.first("weights").alias("weights"),
            F.expr(
                "sort_array(collect_list(struct(item_id, qty, price, code))) AS offers"
            ),
        )
    )
    first_matches_sql = f"""transform({_MATCH_KEYS_EXPR}, wanted -> get(filter(offers, offer ->
        (wanted.qty IS NULL OR wanted.qty = offer.qty)
        AND (wanted.price IS NULL OR wanted.price = offer.price)), 0))"""
    candidates_sql = f"if(size(offers) = 1, offers, array_distinct(array_compact({first_matches_sql})))"
    pairs = find_similar_in_small_pools(
        distinct_bill_lines, receipt_lines_by_name, min_similarity
    )
    return pairs.withColumn("other", F.explode(F.expr(candidates_sql))).drop("offers")


def _pairs_in_large_pools(
    bill_lines: DataFrame,
    receipt_lines: DataFrame,
    lexicon: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Pair lines like :func:`_pairs_in_small_pools`, but distribute each pool across all tasks."""
    match_keys = F.explode(F.expr(_MATCH_KEYS_EXPR))
    first_receipt_lines = (
        receipt_lines.withColumn("agreement", match_keys)
        .groupBy(*POOL_KEY, F.col("item_name").alias("fiscal_name"), "agreement")
        .agg(F.expr("min(struct(item_id, qty, price, code)) AS other"))
    )
    keyed_bill_lines = (
        similar_names(bill_lines, receipt_lines, lexicon, min_similarity)
        .join(bill_lines.distinct(), [*POOL_KEY, "item_name"])
        .withColumn("agreement", match_keys)
    )
    pairs = lookup_join(
        keyed_bill_lines,
        first_receipt_lines,
        *POOL_KEY,
        "fiscal_name",
        "agreement",
        how="inner",
    )
    return pairs.drop("agreement").distinct()


def _fit_log_odds(pairs: DataFrame) -> Column | None:
    """Fit the regression and return its log-odds expression, or None if a class is missing.

    There are only a few thousand distinct feature vectors, so train on those, weighted by count.
    """
    feature_counts = checkpoint(
        pairs.groupBy(*_FEATURES, "label").agg(F.count("*").alias("pairs"))
    )
    if feature_counts.select("label").distinct().count() < 2:
        return None
    training_data = VectorAssembler(
        inputCols=_FEATURES, outputCol="features"
    ).transform(feature_counts)
    lower_bounds = Matrices.dense(1, len(_FEATURES), [0] * len(_FEATURES))
    regression = LogisticRegression(
        weightCol="pairs", regParam=1e-4, lowerBoundsOnCoefficients=lower_bounds
    )
    model = regression.fit(training_data)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
