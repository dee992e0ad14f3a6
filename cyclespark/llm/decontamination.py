"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``w`` consecutive k-grams, the smallest hash is selected as a fingerprint. Two
texts that share ``k + w - 1`` consecutive words select the same k-gram, so a join on fingerprints
finds every shared span of that length using only about a third of the k-grams. Each candidate
match is then extended to the full benchmark window and compared word by word, so hash collisions
cannot cause false positives.

Uses only built-in DataFrame functions. The corpus is scanned once, and only the scan results are
shuffled, never the full texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cyclespark.llm.expressions import indices, words
from cyclespark.llm.joins import drop_rejected
from cyclespark.sources.folders import materialize

WINDOW_WORDS = 10
# A packed fingerprint is one long: the k-gram hash in the high bits, its offset in the low bits.
OFFSET_BITS = 8
OFFSET_MASK = 2**OFFSET_BITS - 1
# Longer windows are fingerprinted on their first words only, to keep the generated code small.
MAX_SPAN = 10
# Maximum number of 64-bit cells in the prefilter bitmap, regardless of benchmark size.
PREFILTER_SIZE = 2**20
# Composite key that distinguishes documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``documents`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``spans``
    are the word ranges covered by matching windows, with a zero-based ``start`` and an exclusive
    ``end``. ``n_hit`` is their total length, and ``item_ids`` are the sorted ids of the matching
    items.

    Null or empty texts produce no spans or windows. Rows with the same ``item_id`` are treated as
    one item, and items with a null id can match but are omitted from ``item_ids``. Duplicate
    documents are preserved, extra columns are ignored, and either input may be empty.
    """
    return _compute_contamination(documents, benchmark, window_words).drop("text_hash")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return uncontaminated rows with all their columns. Rows sharing an id are checked separately."""
    return drop_rejected(
        documents,
        _compute_contamination(documents, benchmark, window_words).filter("n_hit > 0"),
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Compute the result of ``find_contamination`` with an extra ``text_hash`` column."""
    if window_words < 1:
        raise ValueError("a window needs one word at least")
    windows = materialize(
        _benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    scan_results = materialize(
        _scan(documents, windows, window_words), "fingerprint-hits"
    )

    matches = _merge_match_spans(
        _verify_matches(scan_results.filter("hit"), windows)
    ).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same_id = col("doc_id").eqNullSafe(col("found_id"))
    return (
        scan_results.filter("opens_document")
        .select(*DOCUMENT_KEY, "n_words")
        .join(matches, same_id & (col("text_hash") == col("found_hash")), "left")
        .select(
            *DOCUMENT_KEY,
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _word_hashes(text_words: Column | str) -> Column:
    return transform(text_words, lambda word: xxhash64(word))


def _nearby_hashes(start: Column, offsets: range) -> dict[str, Column]:
    """Project the word hashes around ``start`` as separate columns, so each is looked up once."""
    return {
        f"hash_{offset + 1}": coalesce(get("hashes", start + offset), lit(0))
        for offset in offsets
    }


def _ngram_hashes(hash_cols: list[str], span: int) -> list[Column]:
    """Hash each k-gram in the first ``span`` words, packing its offset into the low bits."""
    k = span // 2 + 1

    def hash_ngram(offset: int) -> Column:
        shifted_hashes = [shiftleft(hash_cols[offset + n], n) for n in range(k)]
        combined_hash = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted_hashes)
        return shiftleft(combined_hash, OFFSET_BITS).bitwiseOR(offset)

    return [hash_ngram(offset) for offset in range(span - k + 1)]


def _select_fingerprint(hash_cols: list[str], span: int) -> Column:
    """Return the minimum packed k-gram hash in the first ``span`` words, leftmost on ties."""
    ngrams = _ngram_hashes(hash_cols, span)
    return least(*ngrams) if len(ngrams) > 1 else ngrams[0]


def _is_new_fingerprint(
    packed_hash: Column, prev_hash_cols: list[str], span: int
) -> Column:
    """Check whether the window starting one word earlier selected a different k-gram."""
    ngrams = _ngram_hashes(prev_hash_cols, span)
    return (_fingerprint_offset(packed_hash) == len(ngrams) - 1) | (
        ngrams[0] <= packed_hash
    )


def _fingerprint_offset(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(OFFSET_MASK).cast("int")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows with their ``fingerprint`` and its ``offset``.

    Short items need a shorter guaranteed match length (``span``). Spans are successively halved,
    so the corpus is winnowed for only a few lengths, and for just one if no item is short.
    """
    max_span = min(window_words, MAX_SPAN)
    spans = [max_span >> shift for shift in range(max_span.bit_length())]
    length = least(size("words"), lit(window_words))
    sliding_windows = transform(
        indices(size("words") - length + 1),
        lambda pos: F.slice("words", pos + 1, length),
    )
    prefix_hashes = _nearby_hashes(lit(0), range(max_span))
    span_fingerprints = [
        when(
            size("window") >= span,
            struct(
                lit(span).alias("span"),
                _select_fingerprint(list(prefix_hashes), span).alias("choice"),
            ),
        )
        for span in spans
    ]
    return (
        benchmark.select("item_id", words("text").alias("words"))
        .select("item_id", explode(sliding_windows).alias("window"))
        .filter(size("window") > 0)
        .distinct()
        .withColumn("hashes", _word_hashes("window"))
        .withColumns(prefix_hashes)
        .withColumn("chosen", coalesce(*span_fingerprints))
        .select(
            "item_id",
            array_join("window", " ").alias("phrase"),
            size("window").alias("length"),
            "chosen.span",
            shiftright("chosen.choice", OFFSET_BITS).alias("fingerprint"),
            _fingerprint_offset(col("chosen.choice")).alias("offset"),
        )
    )


def _scan(documents: DataFrame, windows: DataFrame, window_words: int) -> DataFrame:
    """Return candidate fingerprints (``hit``) and one ``opens_document`` row per document.

    Documents are exploded by word position so that winnowing runs in generated code. A bounded
    bitmap prefilter drops nearly all of those rows before anything is written. Each hit keeps
    only the ``context`` words that a matching window could cover, so later stages never carry
    the full text.
    """
    spans = [row.span for row in windows.select("span").distinct().collect()] or [1]
    pos = col("at")
    span = col("span")
    hashes = col("hashes")
    hash_cols = _nearby_hashes(pos, range(-1, max(spans)))
    packed_hash = coalesce(
        *[when(span == n, _select_fingerprint(list(hash_cols)[1:], n)) for n in spans]
    )
    is_new = coalesce(
        *[
            when(span == n, _is_new_fingerprint(col("choice"), [*hash_cols], n))
            for n in spans
        ]
    )

    cell_index = pmod(shiftright("fingerprint", 6), lit(PREFILTER_SIZE))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("fingerprint", 64).cast("int")
    )
    prefilter = windows.groupBy(cell_index.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )

    offset = _fingerprint_offset(col("choice"))
    passes_prefilter = (pos + span <= size(hashes)) & (
        col("bits").bitwiseAND(bit_mask) != 0
    )
    is_first_row = (coalesce(pos, lit(0)) == 0) & (span == spans[0])
    context_start = greatest(pos + offset - window_words + 1, lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1)
    return (
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), words("text").alias("words")
        )
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("span", explode(lit(spans)))
        # The outer variant also stops the optimiser from duplicating the hashing in a filter.
        .select("*", posexplode_outer(hashes).alias("at", "word_hash"))
        .withColumns(hash_cols)
        .withColumn("choice", packed_hash)
        .withColumn("fingerprint", shiftright("choice", OFFSET_BITS))
        .join(broadcast(prefilter), cell_index == col("cell"), "left")
        .filter(passes_prefilter | is_first_row)
        .withColumn("hit", passes_prefilter & ((pos == 0) | is_new))
        .select(
            *DOCUMENT_KEY,
            size("words").cast("long").alias("n_words"),
            is_first_row.alias("opens_document"),
            "hit",
            "fingerprint",
            (pos + offset).alias("position"),
            context_start.alias("first"),
            when(col("hit"), context).alias("context"),
        )
    )


def _verify_matches(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend each hit to its candidate windows and keep the exact word-for-word matches.

    A fingerprint has few distinct (offset, length) pairs however many windows share it, so
    joining on those limits the fan-out.
    """
    alignments = windows.select("fingerprint", "offset", "length").distinct()
    start = col("position") - col("offset")
    candidate_words = F.slice(
        "context", greatest(start - col("first"), lit(0)) + 1, col("length")
    )
    return (
        hits.join(alignments, "fingerprint")
        .filter((start >= 0) & (start + col("length") <= col("n_words")))
        .select(
            *DOCUMENT_KEY,
            start.cast("long").alias("start"),
            (start + col("length")).cast("long").alias("end"),
            array_join(candidate_words, " ").alias("phrase"),
        )
        .join(windows.select("phrase", "item_id"), "phrase")
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into per-document ``n_hit``, ``spans`` and ``item_ids``."""
    start, end = col("start"), col("end")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(start)
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged_item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    return (
        matches.groupBy(*DOCUMENT_KEY, start)
        .agg(
            F.max(end).alias("end"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("opening", when(start > coalesce(prev_max_end, lit(-1)), start))
        .withColumn("start", F.max("opening").over(running_window))
        .groupBy(*DOCUMENT_KEY, start)
        .agg(F.max(end).alias("end"), merged_item_ids.alias("item_ids"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(end - start).alias("n_hit"),
            sort_array(collect_list(struct(start, end))).alias("spans"),
            merged_item_ids.alias("item_ids"),
        )
    )
