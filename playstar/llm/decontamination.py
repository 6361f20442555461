"""Detect benchmark items in documents, even if their numbers, names or units were substituted.

Both sides are normalized to templates: lowercase words, with a typed slot for each number, name and
unit. Sliding windows over the templates are hash-joined. Matches at the same offset form an
alignment, which counts if its slot substitutions are consistent. Uses only native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from playstar.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    store,
)
from playstar.llm.expressions import count_distinct
from playstar.sources.scratch import release

# English number words, and common units of length, mass, volume, time, money and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros % percent degree degrees
""".split()

MAX_BROADCAST_WINDOWS = 200_000

# Matches a word, a number, a single kana or ideograph, or a unit symbol.
_TOKEN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9fff}]]++|[0-9]++(?:[.,][0-9]++)*+|[\x{3040}-\x{9fff}%$€£¥]"
_WORD, _NUMBER, _UNIT, _NAME = range(4)
_DOCUMENT_AND_WORDING = [*DOCUMENT_KEY, "item_id", "wording", "n_tokens", "width"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_covered: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per distinct document and benchmark item (``item_id``, ``text``) it leaks.

    Columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` (the fraction of item tokens
    covered by matching windows) and ``reparameterised`` (verbatim matches alone are insufficient).

    An item has leaked if windows of ``window`` tokens cover ``min_covered`` of its tokens, or all
    of a shorter item. Verbatim windows always count. A window with different slot values counts if,
    across its alignment, each item value maps to one replacement and distinct names stay distinct.
    Whitespace and punctuation are ignored. Items that are null or have fewer than
    ``min_item_tokens`` tokens cannot be identified and are skipped. An item with no ordinary words
    consists only of slots, so its windows must match verbatim.
    """
    index = store(_item_windows(benchmark, window, min_item_tokens))
    counts_by_width = dict(index.groupBy("width").count().collect())
    widths = array(*map(lit, sorted(counts_by_width) or [window]))
    max_item_tokens = lit(index.agg(F.max("n_tokens")).first()[0] or 0)
    doc_windows = _explode_windows(
        _build_templates(select_keyed_texts(docs)).withColumn("width", explode(widths)),
        max_item_tokens,
    )
    doc_windows = doc_windows.select(
        *DOCUMENT_KEY,
        "key",
        col("start").alias("found_at"),
        col("words").alias("found"),
    )
    can_broadcast = sum(counts_by_width.values()) <= MAX_BROADCAST_WINDOWS
    matches = doc_windows.join(broadcast(index) if can_broadcast else index, "key")

    def count_covered_tokens(starts_col: str) -> Column:
        spans = transform(
            flatten(collect_set(starts_col)),
            lambda start: sequence(start, start + col("width") - 1),
        )
        return size(array_distinct(flatten(spans)))

    required_tokens = least("n_tokens", lit(min_covered))
    by_wording = _aggregate_alignments(matches).groupBy(_DOCUMENT_AND_WORDING)
    coverage = by_wording.agg(
        count_covered_tokens("counted").alias("tokens"),
        count_covered_tokens("verbatim").alias("literal"),
    )
    leaks = store(
        coverage.filter(col("tokens") >= required_tokens)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(
            F.max(col("tokens") / col("n_tokens")).alias("coverage"),
            bool_and(col("literal") < required_tokens).alias("reparameterised"),
        )
    )
    release(index)
    return leaks


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``coverage`` (maximum) and ``reparameterised`` (any).

    See :func:`find_leaks` for the matching rule and settings. Texts are searched in full. Null and
    empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null or
    duplicate id are evaluated on their own text.
    """
    by_document = find_leaks(docs, benchmark, **settings).groupBy(*DOCUMENT_KEY)
    results = by_document.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return join_document_results(
        docs,
        store(results),
        contaminated=lambda result: result.isNotNull(),
        item_ids=lambda result: coalesce(result["item_ids"], array()),
        coverage=lambda result: coalesce(result["coverage"], lit(0.0)),
        reparameterised=lambda result: coalesce(result["reparameterised"], lit(False)),
    )


def _item_windows(benchmark: DataFrame, window: int, min_item_tokens: int) -> DataFrame:
    """Build keyed windows for the original and lowercase variants of each benchmark item.

    Names are detected by capitalization, so the lowercase variant is needed to match copies that
    are all lowercase or all uppercase.
    """
    text_variants = explode(array("text", lower("text"))).alias("text")
    items = benchmark.select("item_id", text_variants).distinct()
    items = _build_templates(items.withColumn("wording", xxhash64("text")))
    items = items.withColumn("n_tokens", size("words"))
    items = items.filter(col("n_tokens") >= min_item_tokens)
    items = items.withColumn("width", least("n_tokens", lit(window)))
    return _explode_windows(items, col("n_tokens"))


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the per-token arrays ``words``, ``kinds`` and ``template``."""

    def classify_token(token: Column, word: Column) -> Column:
        is_capitalised = (token != word) & (F.ascii(token) != F.ascii(word))
        return (
            when(word.between("0", ":") | word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(UNITS), _UNIT)
            .when(is_capitalised & (token != upper(token)), _NAME)
            .otherwise(_WORD)
        )

    def encode_token(word: Column, kind: Column) -> Column:
        return when(kind == _WORD, xxhash64(word)).otherwise(kind)

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("kinds", zip_with("tokens", "words", classify_token))
        .withColumn("template", zip_with("words", "kinds", encode_token))
        .drop("text", "tokens")
    )


def _explode_windows(templates: DataFrame, max_item_tokens: Column) -> DataFrame:
    """Return one row per join ``key`` of each window, with ``start``, ``words`` and ``kinds``.

    A window spans ``width`` tokens and is keyed by its template hash. A slot-only template would
    match any table of numbers, so such a window is keyed by its exact words, and by its template
    extended to the nearest ordinary word on either side. The search for that word stops after
    ``max_item_tokens``, since no item is long enough to match beyond that.
    """
    last_start = size("template") - col("width") + 1
    windows = templates.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    template, words, kinds = (
        F.slice(c, "start", "width") for c in ("template", "words", "kinds")
    )
    start, width = col("start"), col("width")
    search_start = greatest(start - max_item_tokens, lit(1))
    left_distance = array_position(
        reverse(F.slice("kinds", search_start, start - search_start)), _WORD
    )
    right_distance = array_position(
        F.slice("kinds", start + width, max_item_tokens), _WORD
    )

    def hash_extended_window(extended_start: Column, extra_tokens: Column) -> Column:
        extended = F.slice(
            "template", extended_start.cast("int"), (width + extra_tokens).cast("int")
        )
        return when(extra_tokens > 0, xxhash64(width, start - extended_start, extended))

    keys = when(array_contains(kinds, _WORD), array(xxhash64(template))).otherwise(
        array(
            xxhash64(words),
            hash_extended_window(start - left_distance, left_distance),
            hash_extended_window(start, right_distance),
        )
    )
    keyed = windows.withColumn("key", explode(keys)).dropna(subset="key")
    return keyed.withColumns({"words": words, "kinds": kinds}).drop("template")


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect the ``verbatim`` and ``counted`` window starts for each item-to-document offset.

    An alignment has at most one entry per item window, however repetitive the document is.
    """
    substitutions = F.filter(
        arrays_zip("kinds", "words", "found"), lambda token: token["kinds"] != _WORD
    )
    offset = col("found_at") - col("start")
    alignments = matches.groupBy(*_DOCUMENT_AND_WORDING, offset).agg(
        collect_set("start").alias("starts"),
        collect_set(when(col("words") == col("found"), col("start"))).alias("verbatim"),
        flatten(collect_set(substitutions)).alias("fills"),
    )

    def count_distinct_by(items: Column, *fields: str) -> Column:
        return count_distinct(
            items, lambda slot: xxhash64(*(slot[name] for name in fields))
        )

    slots = col("fills")
    name_slots = F.filter("fills", lambda slot: slot["kinds"] == _NAME)
    is_consistent = count_distinct_by(
        slots, "kinds", "words", "found"
    ) == count_distinct_by(slots, "kinds", "words")
    names_are_distinct = count_distinct_by(name_slots, "words") == count_distinct_by(
        name_slots, "found"
    )
    valid_starts = when(is_consistent & names_are_distinct, col("starts")).otherwise(
        col("verbatim")
    )
    return alignments.withColumn("counted", valid_starts)
