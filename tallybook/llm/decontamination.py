"""Detect benchmark contamination in Spark SQL, including copies with changed numbers, names or units.

Each text is normalized to a *template*: lowercase tokens, with a typed placeholder for each number,
unit and capitalized word. Sliding windows of the document templates are hash-joined to those of the
benchmark. Windows that align a document with an item at the same offset are grouped into a *match*.
A match is a leak if its placeholder values map consistently: values repeated in the item are also
repeated in the document, and distinct values stay distinct. A verbatim window is always a leak,
even in all uppercase or all lowercase.

Placeholders alone would match any table of numbers, so a non-verbatim match also needs literal
tokens. Counted over the whole match, these must reach ``min_literal_share`` of the window size, or
else number at least two and cover ``min_coverage`` of the item's literal tokens.

Grammatical changes caused by a substitution are ignored: the pronoun for a name, "a" or "an" before
a number, and the plural of a unit. A placeholder covers one token, so a window doesn't match if a
single-token value was replaced with a multi-token one; the item's other windows still do.

Null or empty texts on either side never match, nor do items shorter than ``min_tokens``. Long texts
are not truncated. Each document row produces one result row, even if its id is null or duplicated;
duplicate items count once. If the benchmark is empty, no document is flagged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.rows import to_keyed_rows, row_key
from tallybook.operators.joins import lookup_join
from tallybook.sources.scratch import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{Sc}%°]"
# English number words, units (length, mass, volume, time and currency) and personal pronouns.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_UNIT_NOUNS = (
    """millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ton
    ounce pound liter litre gallon cup second minute hour day week month year cent dollar euro
    degree""".split()
)
_PLURAL_TO_SINGULAR = {"inches": "inch", "feet": "foot", "lbs": "lb", "hrs": "hr"} | {
    f"{noun}s": noun for noun in _UNIT_NOUNS
}
UNITS = [
    *"mm cm m km ft mi mg g kg oz ml l sec min h mph kph percent $ € £ ¥ % °".split(),
    *_PLURAL_TO_SINGULAR,
    *_PLURAL_TO_SINGULAR.values(),
]
PRONOUNS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds. ``max_broadcast_windows`` affects only the query plan."""

    window_tokens: int = 13  # shorter items must match in full
    min_tokens: int = 6  # shorter items would match by chance
    min_literal_share: float = (
        0.4  # literal tokens sufficient for any match, relative to window size
    )
    min_coverage: float = (
        0.5  # below that, the share of the item's literal tokens a match must cover
    )
    min_consistency: float = 0.8  # two values in an item may be equal by coincidence
    max_broadcast_windows: int = 200_000  # larger benchmarks use a shuffle hash join


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find all matches between documents and the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the document offsets ``first_token`` and ``end_token``,
    ``n_windows``, whether any window is ``verbatim``, the placeholder ``consistency`` from 0 to 1,
    and whether the match is a ``leak``.
    """
    return _find_matches(documents, benchmark, matching).drop("key")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, leaked ``item_ids`` and their ``n_windows`` per row."""
    leaks = (
        _find_matches(documents, benchmark, matching)
        .filter("leak")
        .groupBy("key")
        .agg(
            F.collect_set("item_id").alias("item_ids"),
            F.sum("n_windows").alias("n_windows"),
        )
    )
    return lookup_join(documents.select(row_key(), "doc_id"), leaks, "key").select(
        "doc_id",
        F.isnotnull("n_windows").alias("contaminated"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    leaked_keys = materialize(
        _find_matches(documents, benchmark, matching)
        .filter("leak")
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(documents).join(leaked_keys, "key", "left_anti").select("row.*")
    )


def tokens(text: Column | str) -> Column:
    """Tokenize a text into words, numbers and unit symbols."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def build_template(text_tokens: Column | str) -> Column:
    """Lowercase the tokens and substitute ``<number>``, ``<unit>`` and ``<name>`` placeholders.

    All ``PRONOUNS`` are normalized to "they", and "an" to "a".
    """

    def normalize_token(token: Column, lowercased: Column) -> Column:
        replacement = (
            F.when(lowercased.isin(NUMBER_WORDS), "<number>")
            .when(lowercased.isin(UNITS), "<unit>")
            .when(lowercased.isin(PRONOUNS), "they")
            .otherwise("a")
        )
        # Most tokens are in none of the lists, so rule them out with a single lookup.
        return (
            F.when(
                lowercased.isin([*NUMBER_WORDS, *UNITS, *PRONOUNS, "an"]), replacement
            )
            .when(F.ascii(token).between(ord("0"), ord("9")), "<number>")
            .when((token != lowercased) & (token != F.upper(token)), "<name>")
            .otherwise(lowercased)
        )

    return F.zip_with(
        text_tokens, F.transform(text_tokens, lambda t: F.lower(t)), normalize_token
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    item_windows = materialize(_build_item_windows(benchmark, matching))
    counts_by_size = dict(item_windows.groupBy(F.size("template")).count().collect())
    can_broadcast = sum(counts_by_size.values()) <= matching.max_broadcast_windows
    with_join_hint = (
        F.broadcast if can_broadcast else lambda df: df.hint("shuffle_hash")
    )

    # Split documents into probes half as long as the shortest window, so every window contains a
    # full probe. Prefiltering with a semi join on the probes avoids generating most windows.
    window_sizes = sorted(counts_by_size) or [matching.window_tokens]
    probe_size = (window_sizes[0] + 1) // 2
    item_probes = (
        item_windows.withColumn(
            "at", F.explode(F.sequence(F.lit(1), F.size("template") - probe_size + 1))
        )
        .select(F.xxhash64(F.slice("template", "at", probe_size)).alias("probe"))
        .distinct()
    )
    hits = _build_probes(documents, probe_size, window_sizes[-1]).join(
        with_join_hint(item_probes), "probe", "semi"
    )
    windows = _expand_probes_to_windows(hits, window_sizes).transform(
        _with_join_pattern, matching
    )
    return _aggregate_window_matches(
        windows.join(with_join_hint(item_windows.drop("template")), "pattern"), matching
    )


def _build_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build each item's windows, in original case and lowercase, with its literal token count."""
    window_size = matching.window_tokens
    starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - window_size, F.lit(0)))
    windows = F.posexplode(
        F.transform(starts, lambda start: _slice_array("tokens", start, window_size))
    )
    case_variant = F.explode(F.array("text", F.lower("text")))
    return (
        benchmark.select(
            "item_id", F.xxhash64("text").alias("item_hash"), case_variant.alias("text")
        )
        .select("item_id", "item_hash", tokens("text").alias("tokens"))
        .withColumn(
            "item_words", F.size(F.filter(build_template("tokens"), _is_literal_token))
        )
        .select(
            "item_id", "item_hash", "item_words", windows.alias("item_at", "window")
        )
        .filter(F.size("window") >= max(matching.min_tokens, 1))
        .transform(_with_join_pattern, matching)
        .withColumnRenamed("values", "item_values")
        .groupBy(
            "item_id", "item_hash", "item_at", "template", "item_values", "pattern"
        )
        .agg(F.min("item_words").alias("item_words"))
    )


def _is_literal_token(token: Column) -> Column:
    return ~token.startswith("<")


def _with_join_pattern(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Replace ``window`` with ``template`` and ``values``, with one row per ``pattern`` join key.

    A window with any literal token is joined on its template. One that is mostly placeholders is
    joined on its lowercased values, which also matches copies with different capitalization.
    """
    literal_count = F.size(F.filter("template", _is_literal_token))
    join_keys = F.array(
        F.when(literal_count > 0, F.col("template")),
        F.when(
            literal_count < matching.min_literal_share * F.size("template"),
            F.col("values"),
        ),
    )
    return (
        windows.withColumn("template", build_template("window"))
        .withColumn("values", F.transform("window", lambda token: F.lower(token)))
        .withColumn("pattern", F.explode(F.array_compact(join_keys)))
        .drop("window")
    )


def _build_probes(
    documents: DataFrame, probe_size: int, max_window_size: int
) -> DataFrame:
    """Split documents into hashed probes, each with the context tokens needed for its windows."""

    def build_probe(start: Column) -> Column:
        context_start = F.greatest(start - probe_size + 1, F.lit(0))
        return F.struct(
            F.xxhash64(_slice_array("template", start, probe_size)).alias("probe"),
            start.alias("probe_at"),
            context_start.alias("origin"),
            _slice_array(
                "tokens", context_start, probe_size - 1 + max_window_size
            ).alias("around"),
        )

    starts = F.sequence(F.lit(0), F.size("template"), F.lit(probe_size))
    return (
        documents.select(row_key(), "doc_id", tokens("text").alias("tokens"))
        .withColumn("template", build_template("tokens"))
        .select("key", "doc_id", F.inline(F.transform(starts, build_probe)))
    )


def _slice_array(array_col: str, start: Column, size: int) -> Column:
    """Return up to ``size`` elements. In a lambda, ``slice`` would copy the whole array each time."""
    elements = F.array(*(F.get(array_col, start + offset) for offset in range(size)))
    return F.slice(elements, 1, F.size(array_col) - start)


def _expand_probes_to_windows(probes: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Generate the windows whose first complete probe is in ``probes``."""
    return (
        probes.withColumn("at", F.explode(F.sequence("origin", "probe_at")))
        .withColumn("size", F.explode(F.lit(window_sizes)))
        .withColumn("window", F.expr("slice(around, at - origin + 1, size)"))
        .filter("at - origin + size <= size(around)")
        .select("key", "doc_id", "at", "window")
    )


def _aggregate_window_matches(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Aggregate joined windows into matches. A match has at most as many windows as its item."""
    singular_map = F.map_from_arrays(
        F.lit(list(_PLURAL_TO_SINGULAR)), F.lit(list(_PLURAL_TO_SINGULAR.values()))
    )

    def encode_pair(item_value: Column, doc_value: Column) -> Column:
        """Encode a pair as a string, since Spark deduplicates struct arrays in quadratic time."""
        return F.concat_ws(
            " ",
            *(
                F.coalesce(singular_map[value], value)
                for value in (item_value, doc_value)
            ),
        )

    value_pairs = F.zip_with("item_values", "values", encode_pair)
    placeholder_pairs = F.filter(
        value_pairs, lambda _, i: F.col("template")[i].startswith("<")
    )
    literal_positions = F.transform(
        "template", lambda token, i: F.when(_is_literal_token(token), F.col("at") + i)
    )
    matches = (
        windows.withColumns(
            {
                "slots": placeholder_pairs,
                "verbatim": F.col("values") == F.col("item_values"),
            }
        )
        .withColumn("plain_at", F.array_compact(literal_positions))
        .groupBy(
            "key",
            "doc_id",
            "item_id",
            "item_hash",
            F.expr("at - item_at").alias("offset"),
        )
        .agg(
            F.min("at").alias("first_token"),
            F.max(F.col("at") + F.size("template")).alias("end_token"),
            F.size(F.collect_set("at")).alias("n_windows"),
            F.bool_or("verbatim").alias("verbatim"),
            F.array_distinct(F.flatten(F.collect_set("slots"))).alias("fillings"),
            F.size(F.array_distinct(F.flatten(F.collect_set("plain_at")))).alias(
                "words"
            ),
            F.max("item_words").alias("item_words"),
            F.min(F.size("template")).alias("window_size"),
        )
    )

    def count_distinct_values(side: int) -> Column:
        values = F.transform(
            "fillings", lambda pair: F.substring_index(pair, " ", side)
        )
        return F.size(F.array_distinct(values))

    # The mapping is one-to-one if each side has as many distinct values as there are distinct pairs.
    min_distinct = F.least(count_distinct_values(1), count_distinct_values(-1))
    consistency = F.coalesce(F.try_divide(min_distinct, F.size("fillings")), F.lit(1.0))
    literal_count = F.col("words")
    has_enough_literals = (
        literal_count >= matching.min_literal_share * F.col("window_size")
    ) | (
        (literal_count > 1)
        & (literal_count >= matching.min_coverage * F.col("item_words"))
    )
    is_consistent = F.col("consistency") >= matching.min_consistency
    return (
        matches.withColumn("consistency", consistency)
        .withColumn("leak", F.col("verbatim") | (has_enough_literals & is_consistent))
        .drop("item_hash", "offset", "fillings", "words", "item_words", "window_size")
    )
