"""Detect benchmark contamination in Spark SQL, even when numbers, names or units have changed.

    Tom runs 5 km a day.  ->  <name> runs <number> <unit> a <unit>

Documents and benchmark items are normalised to templates like this and joined on n-gram hashes.
Lower-cased word n-grams are joined too, to catch copies whose casing changes which tokens count as
names. A matching n-gram is only a seed: the whole item is compared with the document at that
offset, and the matching n-grams form an alignment. A true variant substitutes each of the item's
values consistently; in an inconsistent alignment, only the verbatim n-grams count.

An n-gram common to many items, such as an instruction, cannot identify an item. It is not used as a
seed, and a document must also match item-specific tokens, which keeps the output size linear in the
number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns, unique_column_name
from poolpulse.operators.skew import first_per_group, skew_join
from poolpulse.scratch import ScratchTable

# Maximum benchmark size for a broadcast join. The broadcast index is about 100 times as large.
BROADCAST_BYTES = 2_000_000
# Larger benchmarks use a shuffle join, prefiltered by a Bloom filter of up to 2**22 64-bit words.
_FILTER_ADDRESS_BITS = 22

# Ids may be null or duplicated, so the keys also include a hash of the text.
_DOC_KEYS = ("doc_id", "doc_hash")
_ITEM_KEYS = ("item_id", "item_hash")

# A token is a word, one character of an unspaced script, a number, a unit, a symbol or an operator.
# A hyphen, asterisk or slash counts as an operator only between numbers or parentheses.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{323AF}"
_TOKEN = (
    rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]+|[0-9]+(?:[.,][0-9]+)*+"
    r"|[\p{L}\p{M}\p{Sc}\p{So}%+=<>^×÷±−≤≥≠√]|[-*/](?<=[0-9)] ?.)(?= ?[0-9(])"
)

_PLACEHOLDERS = ("<number>", "<name>", "<unit>", "<pronoun>")
# English vocabulary for each placeholder type.
_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
_UNITS = """% ° $ € £ ¥ percent degree degrees dollar dollars euro euros cent cents yen
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
# Pronouns change along with names, but not one-to-one: "her" maps to both "him" and "his".
_PRONOUNS = "he she him her his hers himself herself".split()
# These are often capitalised at the start of a sentence and must not be mistaken for names.
_SENTENCE_STARTERS = """a an the this that there it i we you they if in on at for of to and but each every
    how what when where which who why is are does do find""".split()


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_template_tokens: int = 4,
    min_consistency: float = 0.8,
    max_items_per_ngram: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    A document matches when verbatim n-grams (of `window` tokens) and consistent alignments cover
    `min_tokens` of the item's tokens, or all of a shorter item. The same threshold applies to its
    item-specific tokens: those not in any n-gram shared by more than `max_items_per_ngram` items.
    An item with no such tokens must match in full. The output has `doc_id`, `item_id`, `n_matched`
    (token count), `coverage` (fraction of the item matched), `slot_consistency` (minimum across
    alignments) and `reparameterised` (whether any slot value changed).

    Items shorter than `min_template_tokens` require an exact match, and placeholder-only items
    require a verbatim n-gram, because their templates match almost anything. Items with identical
    words are reported under their lowest id, as are variants of items with identical templates.

    Null texts and texts with no tokens never match. Duplicate rows count once, and rows without an
    id are reported under a null id. Other columns are ignored. If either table is empty, so is the
    result. Texts are searched in full, and each needs about 30 times its size in memory.
    """
    docs = docs.select("doc_id", "text", *aliased_columns(doc_hash="xxhash64(text)"))
    items, index = _build_benchmark_index(
        benchmark, window, min_template_tokens, max_items_per_ngram
    )
    ngrams = _document_windows(
        _build_templates(docs, *_DOC_KEYS), sorted(items.measures["widths"]) or [window]
    )
    if (items.measures["size"] or 0) <= broadcast_bytes:
        seeds = ngrams.join(F.broadcast(index), "hash")
    else:
        seeds = skew_join(_prefilter_by_hash(ngrams, index, "hash"), index, "hash")
    n_specific_matched = "size(array_intersect(places, own_places))"
    is_specific_match = f"""IF(size(own_places) = 0, size(places) = item_tokens,
                           {n_specific_matched} >= least({min_tokens}, size(own_places)))"""
    return (
        _align_passages(
            skew_join(_extract_candidate_passages(docs, seeds), items.rows, _ITEM_KEYS)
        )
        .where(F.col("consistency") >= min_consistency)
        .groupBy("doc_id", *_ITEM_KEYS, "item_tokens")
        .agg(
            *aliased_columns(
                places="array_distinct(flatten(collect_set(places)))",
                own_places="first(own_places)",
                slot_consistency="min(consistency)",
                reparameterised="any(is_changed)",
            )
        )
        .where(
            f"size(places) >= least({min_tokens}, item_tokens) AND {is_specific_match}"
        )
        .select(
            *("doc_id", "item_id"),
            *aliased_columns(
                n_matched="bigint(size(places))", coverage="size(places) / item_tokens"
            ),
            *("slot_consistency", "reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop rows of `docs` whose id has a benchmark match; see `find_benchmark_matches`.

    Rows with the same id, including null, are kept or dropped together. Almost all clean rows
    bypass the shuffle.
    """
    contaminated_ids = ScratchTable(
        find_benchmark_matches(docs, benchmark, **match_options).select("doc_id")
    ).rows
    candidate_docs, clean_docs = (
        _prefilter_by_hash(docs, contaminated_ids, "xxhash64(doc_id)", how)
        for how in ("semi", "anti")
    )
    return clean_docs.union(
        skew_join(candidate_docs, contaminated_ids, "doc_id", "anti")
    )


def _build_benchmark_index(
    benchmark: DataFrame,
    window: int,
    min_template_tokens: int,
    max_items_per_ngram: int,
) -> tuple[ScratchTable, DataFrame]:
    """Return deduplicated items with item-specific positions (`own_places`), and seed n-grams."""
    texts = benchmark.select(
        "item_id", "text", *aliased_columns(item_hash="xxhash64(text)")
    )
    trimmed_text = r"regexp_replace(text, r'^\s+|\s+$', '')"
    templated_items = _build_templates(texts, *_ITEM_KEYS, "text").select(
        *(*_ITEM_KEYS, "words", "template"),
        *aliased_columns(
            item_tokens="size(words)",
            width=f"least(size(words), {window})",
            literal=f"IF(size(words) < {min_template_tokens}, {trimmed_text}, NULL)",
        ),
    )
    unique_items = ScratchTable(
        first_per_group(templated_items, ["words", "literal"], _ITEM_KEYS)
    ).rows
    unique_items = unique_items.where("item_tokens > 0")
    unique_templates = first_per_group(
        unique_items.where("literal IS NULL"), ["template"], _ITEM_KEYS
    )
    ngrams = (
        _item_windows(unique_items, "words")
        .union(_item_windows(unique_templates, "template"))
        .distinct()
    )
    item_counts = ngrams.groupBy("hash").agg(
        *aliased_columns(n_items="count(DISTINCT item_hash)")
    )
    ngrams = ScratchTable(skew_join(ngrams, item_counts, "hash")).rows

    is_common = f"n_items > {max_items_per_ngram}"
    common_spans = f"collect_list(IF({is_common}, sequence(item_place, item_place + width - 1), NULL))"
    specific_positions = aliased_columns(
        own_places=f"array_except(sequence(0, max(item_tokens) - 1), flatten({common_spans}))"
    )
    items = ScratchTable(
        skew_join(
            unique_items,
            ngrams.groupBy(*_ITEM_KEYS).agg(*specific_positions),
            _ITEM_KEYS,
        ),
        size="sum(octet_length(concat_ws(' ', words, literal)))",
        widths="collect_set(width)",
    )
    # If all of an item's n-grams are common, fall back to the rarest one as its seed.
    rarest_ngrams = first_per_group(
        ngrams, _ITEM_KEYS, ["n_items", "item_place", "hash"]
    )
    return items, ngrams.where(f"NOT {is_common}").unionByName(
        rarest_ngrams.where(is_common)
    )


def _build_templates(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Tokenize each text into lower-case `words` and a `template` with placeholders for slots."""

    def to_template_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & (token != F.upper(token)) & ~word.isin(_SENTENCE_STARTERS)
        )
        vocab_placeholder = (
            F.when(word.isin(_NUMBERS), "<number>")
            .when(word.isin(_UNITS), "<unit>")
            .otherwise("<pronoun>")
        )
        return (
            F.when(word.isin(*_NUMBERS, *_UNITS, *_PRONOUNS), vocab_placeholder)
            .when((word >= "0") & (word < ":"), "<number>")
            .when(is_name, "<name>")
            .otherwise(word)
        )

    return (
        df.select(
            *passthrough_cols,
            F.regexp_extract_all("text", F.lit(_TOKEN), 0).alias("tokens"),
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            *passthrough_cols,
            "words",
            F.zip_with("tokens", "words", to_template_token).alias("template"),
        )
    )


def _item_windows(items: DataFrame, token_col: str) -> DataFrame:
    """Hash each n-gram of the items' `words` or `template`, skipping placeholder-only n-grams."""
    positions = items.selectExpr(
        "*", "explode(sequence(0, item_tokens - width)) AS item_place"
    )
    ngram = f"slice({token_col}, item_place + 1, width)"
    return positions.where(
        f"exists({ngram}, token -> token NOT IN {_PLACEHOLDERS})"
    ).select(
        *(*_ITEM_KEYS, "item_tokens", "width", "literal", "item_place"),
        *aliased_columns(hash=f"xxhash64(width, {ngram})"),
    )


def _document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash every document n-gram. Hashing the elements is equivalent to hashing their array."""
    hashes = [
        F.xxhash64(
            F.lit(width),
            *(F.get(token_col, F.col("place") + offset) for offset in range(width)),
        )
        for width in widths
        for token_col in ("words", "template")
    ]
    positions = f"sequence(0, greatest(size(words) - {min(widths)}, 0))"
    return docs.selectExpr("*", f"explode({positions}) AS place").select(
        *_DOC_KEYS, "place", F.explode(F.array(*hashes)).alias("hash")
    )


def _prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, hash_expr: str, how: str = "semi"
) -> DataFrame:
    """Filter `df` with a Bloom filter built from the 64-bit `hash_expr` values in `lookup_df`.

    Returns all matching rows plus a few false positives, or the remaining rows if `how="anti"`.
    """
    address = f"shiftrightunsigned({hash_expr}, {64 - _FILTER_ADDRESS_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    address_col, bits_col = (
        unique_column_name(name, df.columns) for name in ("word", "taken")
    )
    bloom_filter = lookup_df.groupBy(F.expr(address).alias(address_col)).agg(
        F.expr(f"bit_or({bitmask})").alias(bits_col)
    )
    might_contain = F.expr(
        f"{address_col} = {address} AND (({bitmask}) & ~{bits_col}) = 0"
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _extract_candidate_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the tokens that line up with the item for each document, item and seed offset."""
    seed_struct = (
        "struct(item_id, item_hash, item_tokens, literal, place - item_place AS shift)"
    )
    seeds_by_doc = ScratchTable(
        seeds.groupBy(*_DOC_KEYS).agg(
            *aliased_columns(shifts=f"collect_set({seed_struct})")
        )
    ).rows
    candidate_docs = skew_join(
        _prefilter_by_hash(docs, seeds_by_doc, "doc_hash"), seeds_by_doc, _DOC_KEYS
    ).withColumn(
        "shifts",
        F.expr("filter(shifts, seed -> contains(text, seed.literal) IS NOT FALSE)"),
    )
    candidate_docs = _build_templates(candidate_docs, "doc_id", "shifts")

    def slice_passage(token_col: str) -> str:
        passage = f"slice({token_col}, greatest(shift, 0) + 1, item_tokens)"
        return f"concat(array_repeat('', greatest(-shift, 0)), {passage})"

    return candidate_docs.selectExpr(
        "doc_id", "words", "template", "inline(shifts)"
    ).select(
        "doc_id",
        *_ITEM_KEYS,
        *aliased_columns(
            doc_words=slice_passage("words"), doc_template=slice_passage("template")
        ),
    )


def _align_passages(passages: DataFrame) -> DataFrame:
    """Align passages with their items, returning matched positions (`places`) and slot consistency.

    Each passage yields up to three alignments. The first is all matching n-grams, provided that
    together they cover the item or have enough fixed (non-placeholder) tokens: at least half the
    n-gram width. The second is the n-grams that qualify individually, so that conflicting values
    elsewhere in the item do not mask them. The third is the verbatim n-grams, and is always
    consistent.

    Consistency is 1 when item values map one-to-one to document values, and decreases with each
    additional mapping.
    """

    def has_enough_fixed_tokens(positions: str) -> str:
        return f"2 * size(filter({positions}, at -> template[at] NOT IN {_PLACEHOLDERS})) >= width"

    def get_covered_positions(condition: str) -> str:
        return f"array_distinct(flatten(filter(fitting, span -> {condition})))"

    word_matches = "words[at] <=> get(doc_words, at)"
    template_matches = "template[at] <=> get(doc_template, at)"
    spans = "transform(sequence(0, item_tokens - width), at -> sequence(at, at + width - 1))"
    matching_spans = f"filter({spans}, span -> forall(span, at -> {word_matches} OR {template_matches}))"
    is_verbatim = f"forall(span, at -> {word_matches})"
    alignments = [
        f"if({has_enough_fixed_tokens('fitted')} OR size(fitted) = item_tokens, fitted, array())",
        get_covered_positions(
            f"{is_verbatim} OR ({has_enough_fixed_tokens('span')} AND forall(span, at -> {template_matches}))"
        ),
        get_covered_positions(is_verbatim),
    ]
    slot_mappings = """array_distinct(transform(
        filter(places, at -> template[at] IN ('<number>', '<name>', '<unit>')),
        at -> struct(words[at] AS was, doc_words[at] AS now)))"""
    n_distinct_values = (
        "least(size(array_distinct(pairings.was)), size(array_distinct(pairings.now)))"
    )
    return (
        passages.select("*", *aliased_columns(fitting=matching_spans))
        .select("*", *aliased_columns(fitted="array_distinct(flatten(fitting))"))
        .select(
            "*",
            *aliased_columns(
                places=f"explode(array_distinct(array({', '.join(alignments)})))"
            ),
        )
        .select("*", *aliased_columns(pairings=slot_mappings))
        .select(
            *("doc_id", *_ITEM_KEYS, "item_tokens", "own_places", "places"),
            *aliased_columns(
                consistency=f"coalesce(try_divide({n_distinct_values}, size(pairings)), 1.0D)",
                is_changed="exists(pairings, pairing -> pairing.was != pairing.now)",
            ),
        )
        .where("size(places) > 0")
    )
