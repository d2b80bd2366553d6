"""Item name similarity, learned from how staff reword names.

Lines matched unambiguously by article code are used to train a lexicon, which corrects misspellings
and weights each word by how well it identifies an article. Words that staff freely add or drop get
no weight, and rare words that are always kept get the most. Names are then compared using weighted
Jaccard similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import lookup_join, union_all
from tallybook.operators.sales import POOL_KEY
from tallybook.sources.scratch import checkpoint, materialize

# Default weighted Jaccard threshold below which names are treated as different articles.
MIN_SIMILARITY = 0.4

# Weights are quantized to integers up to this value. Out-of-vocabulary words get the full weight.
_FULL_WEIGHT = 10


def learn_lexicon(bill_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Learn each ``word``'s canonical form (``meaning``) and ``weight`` (up to 1) from coded lines.

    A word is a misspelling if it never appears on receipts and usually replaces one specific word.
    """
    word_counts = checkpoint(
        _build_training_examples(bill_lines, receipt_lines)
        .withColumn("word", F.explode(F.array_union("billed", "receipted")))
        .selectExpr(
            "word",
            "array_contains(billed, word) AS on_bill",
            "array_contains(receipted, word) AS on_receipt",
            "array_except(billed, receipted) AS added",
            "array_except(receipted, billed) AS dropped",
            "get(dropped, int(array_position(added, word)) - 1) AS opposite",
            "if(size(added) = size(dropped), opposite, NULL) AS stands_for",
        )
        .groupBy("word", "stands_for")
        .agg(
            F.count("*").alias("seen"),
            F.expr("count_if(on_receipt) AS on_receipts"),
            F.expr("count_if(on_receipt AND on_bill) AS kept"),
        )
    )
    total_count = word_counts.select(F.sum("seen")).scalar()
    rarity = 1 - F.log("seen") / F.log1p(total_count)
    word_stats = (
        word_counts.groupBy("word")
        .agg(
            *(F.sum(name).alias(name) for name in ("seen", "on_receipts", "kept")),
            F.expr(
                "max(if(stands_for IS NULL, NULL, struct(seen, stands_for))) AS usual"
            ),
        )
        .withColumn("weight", rarity * (F.col("kept") + 0.5) / (F.col("seen") + 0.5))
    )
    canonical_forms = word_stats.selectExpr(
        "word",
        "if(on_receipts = 0 AND 2 * usual.seen > seen, usual.stands_for, word) AS meaning",
    )
    return lookup_join(
        canonical_forms, word_stats.selectExpr("word AS meaning", "weight"), "meaning"
    )


def similar_names(
    bill_lines: DataFrame,
    receipt_lines: DataFrame,
    lexicon: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return each pool's (``item_name``, ``fiscal_name``) pairs that meet ``min_similarity``."""
    pairs = find_candidate_pairs(bill_lines, receipt_lines, lexicon, min_similarity)
    return pairs.filter(F.col("similarity") >= min_similarity)


def find_candidate_pairs(
    bill_lines: DataFrame,
    receipt_lines: DataFrame,
    lexicon: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Find candidate name pairs using prefix filtering and compute their ``similarity``.

    Each name's words are sorted by ascending frequency in its pool. Similar names share much of
    their weight, so their first common word must be in a prefix of both. Names are joined only on
    these prefix words (*probes*), and a positional filter drops pairs where either side has too
    little weight remaining from that word on.
    """
    _validate_min_similarity(min_similarity)
    threshold = (
        min_similarity - 0.0006
    )  # Allow for similarities being rounded to three decimals.
    names = union_all(
        lines.select(*POOL_KEY, "item_name", F.lit(is_billed).alias("is_billed"))
        for is_billed, lines in [(True, bill_lines), (False, receipt_lines)]
    )
    terms = materialize(_get_weighted_terms(names.distinct(), lexicon))
    sorted_terms = F.sort_array(F.collect_set(F.struct("count", "id", "weight")))
    probes = materialize(
        lookup_join(terms, terms.groupBy(*POOL_KEY, "id").count(), *POOL_KEY, "id")
        .groupBy(names.columns)
        .agg(sorted_terms.alias("terms"))
        .selectExpr(
            "*", "flatten(transform(terms, t -> array_repeat(t.id, t.weight))) AS ids"
        )
        .selectExpr(
            *names.columns,
            # Emit one token per unit of weight, so set Jaccard on the tokens is weighted Jaccard.
            "transform(ids, (id, at) -> hash(id, at - array_position(ids, id))) AS units",
            f"slice(ids, 1, int({1 - threshold} * size(ids)) + 1) AS early",
        )
    ).select("*", F.explode(F.array_distinct("early")).alias("probe"))
    probes = probes.selectExpr(
        "*", "size(units) - array_position(early, probe) + 1 AS remaining"
    )
    receipt_probes = probes.filter("NOT is_billed").selectExpr(
        *POOL_KEY, "probe", "struct(item_name, units, early, remaining) AS other"
    )
    combined_weight_sql = "(size(units) + size(other.units))"
    return (
        probes.filter("is_billed")
        .join(receipt_probes, [*POOL_KEY, "probe"])
        .filter(
            f"least(remaining, other.remaining) >= {threshold / (1 + threshold)} * {combined_weight_sql}"
        )
        .filter("probe = get(array_intersect(early, other.early), 0)")
        .selectExpr(
            *POOL_KEY,
            "item_name",
            "other.item_name AS fiscal_name",
            f"round({combined_weight_sql} / size(array_union(units, other.units)) - 1, 3) AS similarity",
        )
    )


def compute_name_weights(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Build a ``weights`` map, keyed by term ID, for each ``item_name`` with nonzero weight."""
    terms = _get_weighted_terms(
        names.select("item_name").distinct(), lexicon
    ).distinct()
    return (
        terms.groupBy("item_name", "id")
        .agg(F.expr("int(sum(weight)) AS weight"))
        .groupBy("item_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("id", "weight"))).alias(
                "weights"
            )
        )
    )


def find_similar_in_small_pools(
    bill_lines: DataFrame, receipt_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Join bill and receipt lines by pool, keeping the pairs that meet ``min_similarity``.

    Both inputs need the ``weights`` column from :func:`compute_name_weights`. This compares all
    pairs in a pool, but shuffles each row only once instead of once per probe.
    """
    _validate_min_similarity(min_similarity)

    def pack_weights(df: DataFrame, column_name: str) -> DataFrame:
        total_weight_sql = (
            "aggregate(map_values(weights), 0, (total, weight) -> total + weight)"
        )
        terms = F.expr(
            f"struct(weights, map_keys(weights) AS ids, {total_weight_sql} AS total)"
        )
        return df.withColumn(column_name, terms).drop("weights")

    combined_weight_sql = "(one.total + other.total)"
    shared_weight_sql = """aggregate(array_intersect(one.ids, other.ids), 0,
        (total, id) -> total + least(one.weights[id], other.weights[id]))"""
    return (
        pack_weights(bill_lines, "one")
        .join(pack_weights(receipt_lines, "other"), POOL_KEY)
        .filter("arrays_overlap(one.ids, other.ids)")
        .withColumn(
            "similarity",
            F.expr(
                f"round({combined_weight_sql} / ({combined_weight_sql} - {shared_weight_sql}) - 1, 3)"
            ),
        )
        .filter(F.col("similarity") >= min_similarity)
        .drop("one", "other")
    )


def _validate_min_similarity(min_similarity: float) -> None:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")


def _words(column_name: str) -> Column:
    """Tokenize a name into distinct lowercase words, in order, excluding its article code."""
    text = F.lower(F.regexp_replace(column_name, r"(?U)^\s*+[0-9]+", ""))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}\p{So}]+"), 0)
    )


def _build_training_examples(
    bill_lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Return tokenized name pairs for articles with exactly one name per side in a pool."""
    names = union_all(
        [
            bill_lines.selectExpr(*POOL_KEY, "code", "item_name AS billed"),
            receipt_lines.selectExpr(*POOL_KEY, "code", "item_name AS receipted"),
        ]
    )
    sides = ["billed", "receipted"]
    return (
        names.groupBy(*POOL_KEY, "code")
        .agg(
            *(
                F.when(F.min(side) == F.max(side), F.min(side)).alias(side)
                for side in sides
            )
        )
        .select(sides)
        .dropna()
        .distinct()
        .select(*(_words(side).alias(side) for side in sides))
    )


def _get_weighted_terms(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode names into one row per word with positive ``weight``, with its canonical ``id``."""
    words = names.withColumn("word", F.explode(_words("item_name")))
    weight = (
        F.round(_FULL_WEIGHT * F.coalesce("weight", F.lit(1)))
        .cast("int")
        .alias("weight")
    )
    term_id = F.xxhash64(F.coalesce("meaning", "word")).alias("id")
    terms = lookup_join(words, lexicon, "word").select(*names.columns, term_id, weight)
    return terms.filter("weight > 0")
