"""Detect benchmark items in documents, even with substituted numbers, names or units. Uses only DataFrame functions.

"Tom walks 5 km" and "Anna walks twelve miles" share the template "<name> walks <number> <unit>". Sliding windows
over the templates are joined on their hashes. An item's aligned matches in a document must then substitute the
slots consistently: where the item repeats a value, the document must repeat its replacement.
Texts are also matched with each run of names or numbers merged into one slot, so "Mary Ann" can replace "Tom".

All lists of numbers share one template. A slot-only window is therefore hashed together with an anchor, the nearest
literal token, and the distance to it, so that tables in documents do not join with the tables of every item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    join_side,
    row_key,
    store,
    sanitize_text,
    join_by_row_key,
)
from shelfcast.operators.sizes import broadcast_if_small

# Matches a word, a number, a kana or ideograph, or a unit symbol. Whitespace and punctuation are ignored.
# The alternative for cased letters comes first only because it is the fastest.
TOKEN_PATTERN = r"\p{LC}++(?!\p{M})|[\p{L}\p{M}&&[^\u3040-\u9FFF]]+|\p{N}+(?:[.,]\p{N}+){0,4}|[\u3040-\u9FFF%$€£¥°]"
NAME_PATTERN = r"^\p{Lu}\p{Ll}"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion, in lower case.
UNIT_WORDS = """
    mm cm km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
    % percent ° degree degrees
""".split()

# Tokens are 64-bit hashes. A slot is a small sentinel value that replaces the hash.
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = SLOTS = (0, 1, 2)
# Indices of the token values and the merged template among a text's representations.
VERBATIM_READING, MERGED_READING = 0, 2

# Caps the Bloom filter at this many rows of two integers, regardless of benchmark size.
BLOOM_FILTER_CELLS = 1 << 22


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = 8, min_literals: int = 4
) -> DataFrame:
    """Return one row per document and benchmark item that share a window of ``width`` tokens.

    Columns: ``row_key``, ``doc_id``, ``doc_tokens``, ``item_id``, ``item_tokens``, and two counts of the item tokens
    covered by a single passage: ``verbatim_tokens`` (case-insensitive) and ``matched_tokens`` (also allowing consistent
    slot substitutions). A passage with fewer than ``min_literals`` non-slot tokens could be any list of numbers or
    names, so only its verbatim matches count. An item shorter than ``width`` tokens is always a single window.
    A passage consists of segments of matching windows. Inserted or deleted words may shift a segment by up to ``width``
    tokens relative to the passage's seed segment.
    """
    item_windows = store(_build_item_windows(benchmark, width, min_literals))
    item_widths, max_distance = item_windows.agg(
        F.collect_set(F.size("item_template")), F.max("reach")
    ).first()
    widths = sorted({width, *item_widths})
    tokens = _tokenise(
        docs.select(row_key().alias("row_key"), "doc_id", "text"), "row_key", "doc_id"
    )
    windows = _explode_windows(
        _explode_representations(tokens).withColumn("width", F.explode(F.lit(widths))),
        widths,
    )
    if max_distance:
        anchored = F.array(*_anchor_hashes(F.lit(max_distance)))["window"]
        windows = windows.withColumn(
            "window",
            F.explode(F.when(F.col("bare"), anchored).otherwise(F.array("window"))),
        )
    doc_cols = "row_key", "doc_id", F.size("values").alias("doc_tokens")
    windows = windows.select(
        *doc_cols, "merged", "at", "window", *_window_bounds_and_values()
    )
    matches = _prefilter_windows(windows, item_windows).join(
        join_side(item_windows, row_weight=width), ["window", "merged"]
    )

    pair_cols = (
        "row_key",
        "doc_id",
        "doc_tokens",
        "item_key",
        "item_id",
        "item_tokens",
    )
    bounds = F.col("item_bounds")
    positions = F.sequence(bounds[0], F.element_at(bounds, -1) - 1)
    literals = F.transform(
        "item_template", lambda symbol, i: F.when(~symbol.isin(*SLOTS), bounds[i])
    )
    fields = {
        "starts": F.array("at"),
        "places": positions,
        "verbatim": F.when(F.col("values") == F.col("item_values"), positions),
        "literals": F.array_compact(literals),
        "fillings": _slot_substitutions(),
    }
    segments = matches.groupBy(
        *pair_cols, "merged", (F.col("at") - F.col("item_at")).alias("shift")
    ).agg(
        F.struct(
            *(
                _collect_distinct(array_col).alias(name)
                for name, array_col in fields.items()
            )
        ).alias("stretch")
    )
    shift_window = (
        Window.partitionBy(*pair_cols, "merged")
        .orderBy("shift")
        .rangeBetween(-width, width)
    )
    longest_first = F.struct(
        (-F.size("stretch.places")).alias("rank"), "shift", "stretch"
    )
    nearby = F.sort_array(F.collect_list(longest_first).over(shift_window))["stretch"]
    passages = segments.withColumn("nearby", nearby).select(
        *pair_cols,
        _merge_nearby_matches(list(fields), consistent=True).alias("variant"),
        F.size(_merge_nearby_matches(list(fields), consistent=False)["verbatim"]).alias(
            "verbatim_tokens"
        ),
    )
    is_variant = (F.size("variant.literals") >= min_literals) & _is_consistent(
        F.col("variant.fillings")
    )
    matched_tokens = F.greatest(
        F.when(is_variant, F.size("variant.places")), "verbatim_tokens"
    )
    return (
        passages.groupBy(*pair_cols)
        .agg(
            F.max(matched_tokens).alias("matched_tokens"),
            F.max("verbatim_tokens").alias("verbatim_tokens"),
        )
        .drop("item_key")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_passage_tokens: int = 13,
    min_coverage: float = 0.8,
    min_item_tokens: int = 3,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, the maximum ``matched_tokens`` and ``reparameterised``.

    An item matches if a passage covers ``min_passage_tokens`` of its tokens, or ``min_coverage`` of a shorter item.
    ``reparameterised`` is true if some item matched only through slot substitution. An item shorter than
    ``min_item_tokens`` can occur in any text by chance, so it counts only if it also makes up ``min_coverage`` of the
    document. Otherwise it is reported in ``mentioned_ids``.

    All rows are returned, including duplicates, and each is evaluated on its own full text even if its id is null or
    not unique. Null and empty texts match nothing on either side, and an empty benchmark flags nothing. An item
    with a null id flags a document but is not listed. Existing columns with the output names are overwritten.
    """
    item_tokens = F.col("item_tokens")
    required_tokens = F.least(F.lit(min_passage_tokens), item_tokens * min_coverage)
    is_significant = item_tokens >= F.least(
        F.lit(min_item_tokens), F.col("doc_tokens") * min_coverage
    )
    results = store(
        find_benchmark_overlaps(docs, benchmark, width)
        .filter(F.col("matched_tokens") >= required_tokens)
        .groupBy("row_key")
        .agg(
            F.bool_or(is_significant).alias("contaminated"),
            F.sort_array(F.collect_set(F.when(is_significant, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.max(F.when(is_significant, F.col("matched_tokens"))).alias(
                "matched_tokens"
            ),
            F.bool_or(
                is_significant & (F.col("verbatim_tokens") < required_tokens)
            ).alias("reparameterised"),
            F.sort_array(
                F.collect_set(F.when(~is_significant, F.col("item_id")))
            ).alias("mentioned_ids"),
        )
    )
    (num_entries,) = results.agg(
        F.sum(F.greatest(F.size("item_ids") + F.size("mentioned_ids"), F.lit(1)))
    ).first()
    defaults = {
        "contaminated": False,
        "item_ids": [],
        "matched_tokens": 0,
        "reparameterised": False,
        "mentioned_ids": [],
    }
    flagged = join_by_row_key(docs, broadcast_if_small(results, num_entries or 0))
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def _tokenise(texts: DataFrame, *key_cols: str, names: bool = True) -> DataFrame:
    """Tokenise each text into ``values`` (lower-cased token hashes) and ``template`` (the same, with slots)."""

    def is_in_words(token_hash: Column, words: list[str]) -> Column:
        return token_hash.isin([F.expr(f"xxhash64('{word}')") for word in words])

    def to_template_symbol(token_hash: Column, token: Column) -> Column:
        # The string comparisons test the first character: for a digit, then for anything outside a-z.
        is_number = ((token < ":") & (token >= "0")) | is_in_words(
            token_hash, NUMBER_WORDS
        )
        is_name = ((token < "a") | (token >= "{")) & token.rlike(NAME_PATTERN)
        slot = F.when(is_number, NUMBER_SLOT).when(
            is_in_words(token_hash, UNIT_WORDS), UNIT_SLOT
        )
        return (slot.when(is_name, NAME_SLOT) if names else slot).otherwise(token_hash)

    # Upper-casing turns ß into SS, which lower-casing does not undo.
    raw_tokens = F.regexp_extract_all(
        F.replace(sanitize_text(), F.lit("ß"), F.lit("ss")), F.lit(TOKEN_PATTERN), 0
    )
    return (
        texts.select(*key_cols, raw_tokens.alias("written"))
        .withColumn(
            "values", F.transform("written", lambda token: F.xxhash64(F.lower(token)))
        )
        .select(
            *key_cols,
            "values",
            F.zip_with("values", "written", to_template_symbol).alias("template"),
        )
    )


def _explode_representations(tokens: DataFrame) -> DataFrame:
    """Emit three ``symbols`` rows per text: its values, its template, and its template with slot runs ``merged``.

    Values are included because changing a text's case changes which tokens are detected as names. ``runs`` holds the
    start token offset of each merged symbol, followed by the end offset of the text.
    """
    template = F.col("template")
    size = F.size("template")

    def is_run_start(pos: Column) -> Column:
        return ~template[pos].isin(NUMBER_SLOT, NAME_SLOT) | ~template[pos].eqNullSafe(
            F.get(template, pos - 1)
        )

    runs = F.filter(
        F.sequence(F.lit(0), size),
        lambda pos: F.when(pos < size, is_run_start(pos)).otherwise(True),
    )
    representations = F.array(
        "values", template, F.filter(template, lambda _, pos: is_run_start(pos))
    )
    return (
        tokens.withColumns({"runs": runs, "readings": representations})
        .select(
            *tokens.columns,
            "runs",
            F.posexplode_outer("readings").alias("reading", "symbols"),
        )
        .withColumn("merged", F.col("reading") == MERGED_READING)
    )


def _explode_windows(representations: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a row per sliding window, with its start offset ``at`` and its hash ``window``.

    Each row's ``width`` must be one of ``widths``. ``bare`` is true for slot-only windows.
    """

    def case_by_width(sql_template: str, separator: str) -> Column:
        operands = {
            width: separator.join(f"symbols[at + {i}]" for i in range(width))
            for width in widths
        }
        cases = " ".join(
            f"WHEN {width} THEN {sql_template.format(symbols)}"
            for width, symbols in operands.items()
        )
        return F.expr(f"CASE width {cases} ELSE {sql_template.format(0)} END")

    last_start = F.size("symbols") - F.col("width")
    starts = representations.withColumn(
        "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return starts.withColumns(
        {
            "window": case_by_width("xxhash64({})", ", "),
            "bare": case_by_width("({}) >> 2 = 0", " | "),
        }
    )


def _window_bounds_and_values() -> tuple[Column, Column]:
    """Return a window's ``bounds`` (each symbol's token offset, then the end offset) and the ``values`` they span."""

    def token_offset(symbol_idx: Column) -> Column:
        return F.when(F.col("merged"), F.col("runs")[symbol_idx]).otherwise(symbol_idx)

    start = F.col("at")
    end = F.col("at") + F.col("width")
    bounds = F.when(
        F.col("merged"), F.slice("runs", start + 1, F.col("width") + 1)
    ).otherwise(F.sequence(start, end))
    return bounds.alias("bounds"), F.slice(
        "values", token_offset(start) + 1, token_offset(end) - token_offset(start)
    ).alias("values")


def _anchor_hashes(max_distance: Column) -> Iterator[Column]:
    """Yield ``window`` hashed with the nearest literal before it, then after it, plus the distance. Null if none."""
    start = F.col("at")
    preceding = F.reverse(
        F.slice(
            "symbols",
            start - F.least(start, max_distance) + 1,
            F.least(start, max_distance),
        )
    )
    for side, symbols in enumerate(
        [preceding, F.slice("symbols", start + F.col("width") + 1, max_distance)]
    ):
        anchor = F.get(reduce(F.array_remove, SLOTS, symbols), 0)
        distance = F.array_position(symbols, anchor).cast("int")
        anchored_hash = F.xxhash64("window", F.lit(side), anchor, distance)
        yield F.when(
            anchor.isNotNull(),
            F.struct(anchored_hash.alias("window"), distance.alias("reach")),
        )


def _build_item_windows(
    benchmark: DataFrame, width: int, min_literals: int
) -> DataFrame:
    """Build each item's windows with and without name slots, as names are undetectable in a single-case copy."""
    items = benchmark.select(
        "item_id", "text", F.xxhash64("text").alias("item_key")
    ).distinct()
    token_dfs = (
        _tokenise(items, "item_key", "item_id", names=names) for names in (True, False)
    )
    tokens = reduce(DataFrame.unionByName, token_dfs).withColumn(
        "item_tokens", F.size("values")
    )
    representations = _explode_representations(tokens).withColumn(
        "width", F.least(F.size("symbols"), F.lit(width))
    )
    min_width = F.when(F.col("reading") == VERBATIM_READING, 1).otherwise(
        min(min_literals, width)
    )
    windows = _explode_windows(
        representations.filter(F.col("width") >= min_width), list(range(1, width + 1))
    )
    template = F.when(F.col("merged"), F.col("symbols")).otherwise(F.col("template"))
    bounds, values = _window_bounds_and_values()
    item_windows = windows.withColumn(
        "anchor", F.when(F.col("bare"), F.coalesce(*_anchor_hashes(F.size("symbols"))))
    ).select(
        F.when(F.col("bare"), F.col("anchor.window"))
        .otherwise(F.col("window"))
        .alias("window"),
        "anchor.reach",
        "merged",
        "item_key",
        "item_id",
        "item_tokens",
        F.col("at").alias("item_at"),
        F.slice(template, F.col("at") + 1, F.col("width")).alias("item_template"),
        bounds.alias("item_bounds"),
        values.alias("item_values"),
    )
    return item_windows.dropna(subset="window").distinct()


def _prefilter_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop nearly all non-matching windows before the shuffle, using a broadcast Bloom filter."""
    cell = F.shiftright("window", 18).bitwiseAND(BLOOM_FILTER_CELLS - 1)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, cast(shiftright(window, {shift}) & 63 AS INT))"
            for shift in (0, 6, 12)
        )
    )
    bloom = item_windows.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits"))
    return windows.join(
        F.broadcast(bloom),
        (cell == F.col("cell")) & (F.col("bits").bitwiseAND(bits) == bits),
        "semi",
    )


def _collect_distinct(array_col: Column) -> Column:
    """Collect the distinct elements of a group's arrays. A group is one segment, so the item length bounds its size."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _merge_nearby_matches(fields: list[str], consistent: bool) -> Column:
    """Merge a segment (``stretch``) with the ``nearby`` segments that match different windows of the document.

    If ``consistent`` is set, skip segments whose slot substitutions conflict with those merged so far.
    """

    def merge_segment(passage: Column, segment: Column) -> Column:
        can_merge = ~F.arrays_overlap(passage["starts"], segment["starts"])
        if consistent:
            can_merge &= _is_consistent(
                F.array_union(passage["fillings"], segment["fillings"])
            )
        merged = F.struct(
            *(
                F.array_union(passage[name], segment[name]).alias(name)
                for name in fields
            )
        )
        return F.when(can_merge, merged).otherwise(passage)

    return F.aggregate("nearby", F.col("stretch"), merge_segment)


def _slot_substitutions() -> Column:
    """Return the slot kind, item value and document value for each slot of a matched window.

    Name runs of equal length are paired element-wise. A run of a different length at the window's edge may have merged
    with the text around the passage, so it is skipped here and checked by the windows where it is an interior slot.
    """

    def slice_run(values_col: str, bounds_col: str, i: Column) -> Column:
        starts = F.col(bounds_col)
        return F.slice(values_col, starts[i] - starts[0] + 1, starts[i + 1] - starts[i])

    def get_substitutions(kind: Column, i: Column) -> Column:
        def make_substitution(item_value: Column, doc_value: Column) -> Column:
            return F.struct(
                kind.alias("kind"),
                F.xxhash64(item_value).alias("original"),
                F.xxhash64(doc_value).alias("found"),
            )

        item_run = slice_run("item_values", "item_bounds", i)
        doc_run = slice_run("values", "bounds", i)
        is_same_length = F.size(item_run) == F.size(doc_run)
        is_interior = i.between(1, F.size("item_template") - 2)
        elementwise = F.zip_with(
            item_run, doc_run, lambda x, y: make_substitution(F.array(x), F.array(y))
        )
        return F.when((kind == NAME_SLOT) & is_same_length, elementwise).when(
            kind.isin(*SLOTS) & (is_same_length | is_interior),
            F.array(make_substitution(item_run, doc_run)),
        )

    return F.flatten(F.array_compact(F.transform("item_template", get_substitutions)))


def _is_consistent(substitutions: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names stay distinct."""

    def is_unique(slots: Column, field: str) -> Column:
        return F.size(F.array_distinct(slots[field])) == F.size(slots)

    return is_unique(substitutions, "original") & is_unique(
        F.filter(substitutions, lambda s: s["kind"] == NAME_SLOT), "found"
    )
