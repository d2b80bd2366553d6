"""Find the nearest receipt name by edit distance for bill lines without an article code.

The search is exact. Most names have few candidates and are compared by brute force. When an order
or transaction has many receipt names, candidates come from an inverted index of n-grams:

1. Receipt names sharing a name's rarest n-gram give an upper bound on its distance (``reach``).
2. Split the name into disjoint n-grams. An edit changes at most one, so a receipt name within the
   bound contains at least one of any ``reach + 1`` of them, and the rarest are looked up. Fewer
   are needed if the receipt name starts with an article code, whose digits consume edits, so
   receipt names are blocked by code length.
3. A name too short to have that many n-grams falls back to a length filter: its candidates are
   the receipt names whose length differs by at most ``reach``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.operators.joins import lookup_join, filter_by_batch_keys, union_all
from tallybook.operators.sales import POOL_KEY, Sales
from tallybook.sources.scratch import checkpoint, materialize

# Groups with more receipt names than this use the n-gram index instead of brute force.
BRUTE_FORCE_THRESHOLD = 64

_GROUP_KEYS = [*POOL_KEY, "qty"]
_SEARCH_KEYS = [*_GROUP_KEYS, "name"]
_BLOCKING_KEYS = [*_GROUP_KEYS, "digits"]
# Identifies the receipt names of one block and length that have an n-gram at a given position.
_NGRAM_INDEX_KEYS = [*_BLOCKING_KEYS, "gram", "offered_length", "offered_at"]
_EDIT_DISTANCE_EXPR = "levenshtein(name, trim(fiscal_name))"
_NGRAM_SIZES_EXPR = "array(6, 4, 3, 2)"
_NUM_SALTS = 16

# A sketch is a bitset of 64-bit words, with a bit set for each character and bigram of a name.
_CHARACTER_WORDS = range(2)
_PAIR_WORDS = range(2, 6)


def find_nearest_receipt_names(
    sales: Sales, few_names: int = BRUTE_FORCE_THRESHOLD
) -> DataFrame:
    """Match distinct uncoded bill lines to the nearest receipt line of their order and quantity."""
    uncoded_lines = materialize(
        sales.bill_lines()
        .filter("item_name IS NOT NULL AND code IS NULL")
        .select(*_GROUP_KEYS, "bill_no", "item_name", F.trim("item_name").alias("name"))
    )
    receipt_names = materialize(
        filter_by_batch_keys(sales.receipt_lines(), uncoded_lines, *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, F.col("item_name").alias("fiscal_name"))
        .agg(F.min("item_id").alias("item_id"))
    )
    best_matches = (
        candidate_pairs(
            uncoded_lines.select(_SEARCH_KEYS).distinct(), receipt_names, few_names
        )
        .filter("may_win")
        .groupBy(_SEARCH_KEYS)
        .agg(
            F.expr(
                f"min(struct({_EDIT_DISTANCE_EXPR} AS distance, item_id, fiscal_name)) AS best"
            )
        )
    )
    return (
        lookup_join(uncoded_lines, best_matches, *_SEARCH_KEYS, how="inner")
        .groupBy("bill_no", "item_name", "qty")
        .agg(F.min("best").alias("best"))
        .select(
            "bill_no",
            "item_name",
            "qty",
            "best.item_id",
            "best.fiscal_name",
            "best.distance",
        )
    )


def candidate_pairs(
    bill_names: DataFrame,
    receipt_names: DataFrame,
    few_names: int = BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Pair bill names with candidates; ``may_win`` is false if a lower bound rules the pair out."""
    large_groups = checkpoint(
        receipt_names.groupBy(_GROUP_KEYS).count().filter(F.col("count") > few_names)
    )
    brute_force_pairs = bill_names.join(large_groups, _GROUP_KEYS, "left_anti").join(
        receipt_names, _GROUP_KEYS
    )
    brute_force_pairs = brute_force_pairs.withColumn("may_win", F.lit(True))
    if large_groups.isEmpty():
        return brute_force_pairs
    large_group_dfs = (
        df.join(large_groups, _GROUP_KEYS, "left_semi")
        for df in (bill_names, receipt_names)
    )
    ngram_pairs = _find_ngram_candidates(*large_group_dfs).select(
        brute_force_pairs.columns
    )
    return brute_force_pairs.union(ngram_pairs.distinct())


def _find_ngram_candidates(
    bill_names: DataFrame, receipt_names: DataFrame
) -> DataFrame:
    bill_names = materialize(_with_sketch(bill_names, "name", "wanted"))
    code_length = F.length(F.regexp_extract(F.trim("fiscal_name"), "^[0-9]{0,9}", 0))
    receipt_names = _with_sketch(receipt_names, "trim(fiscal_name)", "offered")
    receipt_names = materialize(receipt_names.withColumn("digits", code_length))
    postings = _explode_ngrams(receipt_names, "trim(fiscal_name)")
    posting_counts = materialize(postings.groupBy(_NGRAM_INDEX_KEYS).count())
    blocks = receipt_names.groupBy(_BLOCKING_KEYS).agg(
        F.min("offered_length").alias("shortest")
    )
    lower_bound = F.expr(_edit_distance_lower_bound("wanted", "offered"))

    def salted_join(
        probe_df: DataFrame, index_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        # Salt the join key to spread the names that share a hot key across several tasks.
        salted_df = probe_df.withColumn(
            "salt", F.pmod(F.hash("name"), F.lit(_NUM_SALTS))
        )
        salted_keys = salted_df.select(*keys, "salt").distinct()
        return salted_df.join(index_df.join(salted_keys, keys), [*keys, "salt"])

    rarest_ngrams = (
        _explode_ngrams(bill_names, "name")
        .join(
            posting_counts.groupBy(*_BLOCKING_KEYS, "gram").agg(
                F.sum("count").alias("count")
            ),
            [*_GROUP_KEYS, "gram"],
        )
        .groupBy(*bill_names.columns, "digits")
        .agg(F.expr("min(struct(-length(gram), count, gram)).gram AS gram"))
    )
    initial_matches = (
        salted_join(materialize(rarest_ngrams), postings, [*_BLOCKING_KEYS, "gram"])
        .groupBy(*_SEARCH_KEYS, "digits")
        .agg(F.min_by("fiscal_name", lower_bound).alias("fiscal_name"))
    )
    # Edit distance never exceeds the longer name's length, so use that if no n-gram is shared.
    upper_bound = F.expr(
        f"least({_EDIT_DISTANCE_EXPR}, greatest(wanted_length, shortest))"
    )
    searches = materialize(
        bill_names.join(blocks, _GROUP_KEYS)
        .join(initial_matches, [*_SEARCH_KEYS, "digits"], "left")
        .withColumn("reach", F.min(upper_bound).over(Window.partitionBy(_SEARCH_KEYS)))
        .drop("fiscal_name", "shortest")
        .transform(_with_ngram_budget)
    )
    ngram_probes = materialize(
        _select_rarest_ngrams(searches.filter("size IS NOT NULL"), posting_counts)
    )
    lengths = F.expr("explode(sequence(wanted_length - reach, wanted_length + reach))")
    length_probes = searches.filter("size IS NULL").withColumn(
        "offered_length", lengths
    )
    candidates = salted_join(ngram_probes, postings, _NGRAM_INDEX_KEYS), salted_join(
        length_probes, receipt_names, [*_BLOCKING_KEYS, "offered_length"]
    )
    return union_all(candidates).withColumn("may_win", lower_bound <= F.col("reach"))


def _with_ngram_budget(searches: DataFrame) -> DataFrame:
    """Add the largest n-gram ``size`` that yields more n-grams than edits can change (``spoiled``).

    If the name has no digit in its first ``reach + 1`` characters, an article code costs one edit
    per digit. Those edits are contiguous, so ``size`` of them change only one n-gram.
    """
    max_changed = "reach - code_edits + (code_edits + size - 1) div size"
    has_early_digit = "left(name, reach + 1) RLIKE '[0-9]'"
    valid_sizes = (
        f"filter({_NGRAM_SIZES_EXPR}, size -> wanted_length div size > {max_changed})"
    )
    return (
        searches.withColumn("code_edits", F.expr(f"if({has_early_digit}, 0, digits)"))
        .filter("code_edits <= reach")
        .withColumn("size", F.expr(f"get({valid_sizes}, 0)"))
        .withColumn("spoiled", F.expr(max_changed))
    )


def _select_rarest_ngrams(searches: DataFrame, posting_counts: DataFrame) -> DataFrame:
    """Return the index keys to probe for the ``spoiled + 1`` rarest n-grams of each search.

    An edit shifts an n-gram by at most one position, which limits the positions to probe.
    """
    shift = "(offered_at - at)"
    min_edits = f"greatest(abs({shift}), code_edits) + abs(offered_length - wanted_length - {shift})"
    index_entry = F.when(
        F.expr(f"{min_edits} <= reach"),
        F.struct("offered_length", "offered_at", "count"),
    )
    frequency_window = Window.partitionBy(*_SEARCH_KEYS, "digits").orderBy(
        F.asc_nulls_first("offers"), "at"
    )
    return (
        searches.withColumn(
            "at", F.expr("explode(sequence(wanted_length - size, 0, -size))")
        )
        .withColumn("gram", F.expr("substring(name, at + 1, size)"))
        .join(posting_counts, [*_BLOCKING_KEYS, "gram"], "left")
        .groupBy(*searches.columns, "at", "gram")
        .agg(
            F.collect_list(index_entry).alias("cells"),
            F.sum(index_entry["count"]).alias("offers"),
        )
        .withColumn("turn", F.row_number().over(frequency_window))
        .filter("turn <= spoiled + 1")
        .select(*searches.columns, "gram", F.inline("cells"))
    )


def _explode_ngrams(df: DataFrame, text: str) -> DataFrame:
    starts = f"slice(sequence(1, length({text})), 1, greatest(length({text}) - gram_size + 1, 0))"
    ngrams = F.expr(
        f"transform({starts}, start -> substring({text}, start, gram_size))"
    )
    with_sizes = df.withColumn("gram_size", F.explode(F.expr(_NGRAM_SIZES_EXPR)))
    return with_sizes.select(
        *df.columns, F.posexplode(ngrams).alias("offered_at", "gram")
    )


def _with_sketch(df: DataFrame, text: str, prefix: str) -> DataFrame:
    char_bit = f"pmod(ascii(a), {64 * len(_CHARACTER_WORDS)})"
    bigram_bit = f"{64 * _PAIR_WORDS.start} + pmod(hash(a, b), {64 * len(_PAIR_WORDS)})"
    bits = f"zip_with(chars, slice(chars, 2, size(chars)), (a, b) -> array({char_bit}, {bigram_bit}))"
    word_exprs = (
        f"aggregate(filter(bits, bit -> bit div 64 = {word}), 0L,"
        f" (found, bit) -> found | shiftleft(1L, bit % 64)) AS {prefix}_{word}"
        for word in range(_PAIR_WORDS.stop)
    )
    return (
        df.selectExpr("*", f"regexp_extract_all({text}, '(?s).', 0) AS chars")
        .selectExpr("*", f"flatten({bits}) AS bits")
        .selectExpr(*df.columns, f"size(chars) AS {prefix}_length", *word_exprs)
    )


def _edit_distance_lower_bound(left: str, right: str) -> str:
    """Build a SQL lower bound on edit distance from the sketches with these column prefixes.

    An edit adds or removes one character and breaks at most two bigrams.
    """

    def directed_bounds(source: str, target: str) -> str:
        def count_missing(words: range) -> str:
            return " + ".join(
                f"bit_count({source}_{word} & ~{target}_{word})" for word in words
            )

        insertions = f"greatest({target}_length - {source}_length, 0)"
        return f"{insertions} + {count_missing(_CHARACTER_WORDS)}, ({count_missing(_PAIR_WORDS)} + 1) div 2"

    return f"greatest({directed_bounds(left, right)}, {directed_bounds(right, left)})"
