"""Detect benchmark contamination in a corpus with SimHash, using only DataFrame functions.

1. Fingerprint windows of the same length as a benchmark passage. A window with too few benchmark shingles cannot pass
   verification, so a single join on the corpus shingles selects candidate windows with no false negatives. If the
   benchmark has too many shingles to broadcast, a Bloom filter prunes the corpus before that join's shuffle.
2. Use multi-index hashing (Norouzi et al. 2012) to find every passage of that length within the Hamming radius. At
   least one of the eight blocks differs by at most an eighth of the radius, so each block is indexed with all such
   variants. Only distinct fingerprints are probed, and a second, independent fingerprint filters out chance matches.
3. Verify candidates by exact weighted shingle similarity. Shared shingles are weighted by the words they cover, so a
   changed word costs one word rather than all five shingles that contain it.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.bloom import apply_bloom_filter
from riskloom.llm.columns import (
    inclusive_range,
    select_id_and_text,
    bind_once,
    split_normalized_words,
    shingles,
    text_or_empty,
    make_unique_column_name,
)
from riskloom.runtime import broadcast_if_small, prepare_lookup, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Allowed probability that a window at the similarity threshold is outside the radius; far lower for closer matches.
FALSE_NEGATIVE_RATE = 1e-4
MIN_LINE_WORDS = 8
N_BLOCKS = 8
BLOCK_BITS = 8
FINGERPRINT_BITS = N_BLOCKS * BLOCK_BITS
# Prevents floating-point error from rounding a whole-number product up to the next integer.
ROUNDING_TOLERANCE = 1e-9
MAX_BROADCAST_SHINGLES = 1_000_000
# Stride, in words, of the overlapping chunks (the ``stretch`` column) that group the hits and windows of a long text.
STRETCH_WORDS = 25_000
FINGERPRINT_COLUMNS = ["size", "fingerprint", "second"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int | None = None,
    min_line_words: int = MIN_LINE_WORDS,
) -> DataFrame:
    """Return the best matching window for each document and each benchmark item (``item_id``, ``text``) it contains.

    Each full item is searched for as a passage. Because a question often leaks without its answer, so is each line
    that has at least ``min_line_words`` words and appears in no item with different text. Case, whitespace and
    punctuation are ignored. Output columns: ``doc_id``, ``item_id``, ``similarity``, the Hamming ``distance``, and the
    window's ``first_word`` (zero-based) and ``n_words``. The best window has the highest :func:`shingle_similarity`;
    ties go to the longest, then the earliest. At a threshold of 0.8, shared shingles must cover 8/9 of the words. By
    default, the Hamming ``radius`` is derived from ``min_similarity``; see :func:`compute_hamming_radius`.

    An item with fewer than ``shingle_words`` words is a single shingle, so it matches wherever its words appear
    consecutively, however common they are. In scripts written without spaces, each character counts as a word.

    Long texts are never truncated. Null or empty texts and items never match. Duplicate rows count once, and a null id
    is reported as null. Other columns are ignored. The result is empty if either input is empty.
    """
    matches = _find_matches(
        docs, benchmark, shingle_words, min_similarity, radius, min_line_words
    )
    window = struct("similarity", "distance", "first_word", "n_words")
    rank_key = struct("similarity", "n_words", -col("first_word"), -col("distance"))
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        max_by(window, rank_key).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int | None = None,
    min_line_words: int = MIN_LINE_WORDS,
) -> DataFrame:
    """Drop rows whose text :func:`find_contamination` flags, with or without an id. Other rows are unchanged."""
    matches = _find_matches(
        docs, benchmark, shingle_words, min_similarity, radius, min_line_words
    )
    key_col = make_unique_column_name(docs, "leaked")
    contaminated_keys = prepare_lookup(
        matches.select(col("row_key").alias(key_col)).distinct()
    )
    return docs.join(contaminated_keys, _row_key() == col(key_col), "left_anti")


def compute_hamming_radius(
    min_similarity: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> int:
    """Return a Hamming radius that misses at most ``false_negative_rate`` of the windows at ``min_similarity``.

    The result is rounded up to the largest radius that uses the same index, giving 23 bits at a similarity of 0.8.
    """
    return min(
        FINGERPRINT_BITS,
        _max_hamming_distance(min_similarity, FINGERPRINT_BITS, false_negative_rate)
        // N_BLOCKS
        * N_BLOCKS
        + N_BLOCKS
        - 1,
    )


def _max_hamming_distance(
    similarity: float, n_bits: int, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> int:
    """Return a binomial bound on the distance. Each bit flips with probability (angle between the word sets) / pi."""
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    pmf = [
        math.comb(n_bits, k) * flip_prob**k * (1 - flip_prob) ** (n_bits - k)
        for k in range(n_bits + 1)
    ]
    return next(
        k for k in range(n_bits + 1) if sum(pmf[k + 1 :]) <= false_negative_rate
    )


def simhash(hashes: Column) -> Column:
    """Compute the SimHash of an array of 64-bit hashes: each bit is set if it is set in more than half of them."""

    def majority_bits(bound_hashes: Column) -> Column:
        def add_bit(acc: Column, bit: Column) -> Column:
            votes = size(
                F.filter(bound_hashes, lambda value: value.bitwiseAND(bit) != 0)
            )
            return when(2 * votes > size(bound_hashes), acc.bitwiseOR(bit)).otherwise(
                acc
            )

        bit_masks = expr(
            f"array({', '.join(f'shiftleft(1L, {pos})' for pos in range(FINGERPRINT_BITS))})"
        )
        return aggregate(bit_masks, lit(0).cast("bigint"), add_bit)

    return bind_once(hashes, majority_bits)


def shingle_similarity(
    left: Column, right: Column, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the weighted Jaccard similarity of the shingles of two non-empty word arrays.

    The intersection is the number of words covered by shared shingles in both arrays. The union is the total word
    count minus the intersection. A repeated word contributes the smaller of its covered counts on the two sides.
    """

    def get_covered_words(words: Column, shared_shingles: Column) -> Column:
        def get_covered_positions(shingle: Column, pos: Column) -> Column:
            return inclusive_range(
                pos, when(array_contains(shared_shingles, shingle), pos + width - 1)
            )

        positions = array_distinct(
            flatten(transform(build_text_shingles(words), get_covered_positions))
        )
        return _number_occurrences(transform(positions, lambda pos: words[pos]))

    def build_text_shingles(words: Column) -> Column:
        return shingles(words, width, lambda ngram: array_join(ngram, " "))

    def count_shared_words(shared_shingles: Column) -> Column:
        return size(
            array_intersect(
                get_covered_words(left, shared_shingles),
                get_covered_words(right, shared_shingles),
            )
        )

    n_shared = bind_once(
        array_intersect(build_text_shingles(left), build_text_shingles(right)),
        count_shared_words,
    )
    return bind_once(n_shared, lambda n: n / (size(left) + size(right) - n))


def _number_occurrences(words: Column) -> Column:
    """Suffix each word with an occurrence number so that set operations preserve duplicate counts."""
    return bind_once(
        sort_array(words),
        lambda sorted_words: transform(
            sorted_words,
            lambda word, pos: concat_ws(
                "#", word, pos - array_position(sorted_words, word)
            ),
        ),
    )


def _with_fingerprints(rows: DataFrame, words_col: str) -> DataFrame:
    """Add a word array's ``size``, its SimHash ``fingerprint`` and an independent ``second`` fingerprint."""
    hashed = rows.withColumn(
        "hashes",
        transform(_number_occurrences(col(words_col)), lambda word: xxhash64(word)),
    )
    rehashed = transform("hashes", lambda value: xxhash64(value))
    fingerprint_exprs = size(words_col), simhash(col("hashes")), simhash(rehashed)
    return hashed.withColumns(dict(zip(FINGERPRINT_COLUMNS, fingerprint_exprs))).drop(
        "hashes"
    )


def _row_key() -> Column:
    return struct(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _extract_passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and tokenized ``passage`` to search for."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).withColumn(
        "whole", split_normalized_words(col("text"))
    )
    lines = items.withColumn("line", explode(split("text", "\n")))
    lines = lines.select(
        "item_id",
        xxhash64("whole").alias("item"),
        split_normalized_words(col("line")).alias("passage"),
    )
    lines = lines.filter(size("passage") >= min_line_words)
    single_item_passages = (
        lines.groupBy("passage")
        .agg((F.min("item") == F.max("item")).alias("is_own"))
        .filter("is_own")
    )
    single_item_lines = lines.join(single_item_passages, "passage", "left_semi").select(
        "item_id", "passage"
    )
    passages = single_item_lines.union(items.select("item_id", "whole")).filter(
        size("passage") > 0
    )
    return passages.distinct()


def _split_into_blocks(fingerprint: str) -> Column:
    """Split a fingerprint into blocks, each tagged with its block index in the higher bits."""
    values = [
        shiftright(fingerprint, BLOCK_BITS * n).bitwiseAND(2**BLOCK_BITS - 1)
        for n in range(N_BLOCKS)
    ]
    return array(*[value + (n << BLOCK_BITS) for n, value in enumerate(values)])


def _find_shingle_hits(texts: DataFrame, passages: DataFrame, width: int) -> DataFrame:
    """Return each word offset (``at``) where a passage shingle starts in a text, once per matching passage ``size``."""
    passage_shingles = passages.select(
        explode(shingles(col("passage"), width)).alias("shingle"), "size"
    )
    passage_shingles = materialize(passage_shingles.distinct())
    hashed = texts.select(
        "row_key",
        shingles(split_normalized_words(col("text")), width).alias("shingles"),
    )
    hashed = hashed.withColumn("n_words", size("shingles") + width - 1)
    # Use an outer explode so the optimizer does not add a non-empty filter that recomputes the shingles.
    text_shingles = hashed.select(
        "row_key", "n_words", posexplode_outer("shingles").alias("at", "shingle")
    )
    if passage_shingles.count() <= MAX_BROADCAST_SHINGLES:
        return text_shingles.join(broadcast(passage_shingles), "shingle")
    return apply_bloom_filter(text_shingles, passage_shingles, "shingle").join(
        passage_shingles.hint("merge"), "shingle"
    )


def _find_window_starts(
    hits: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return the ``starts`` of windows that may meet the threshold, by ``row_key``, ``stretch`` and passage ``size``."""
    passage_size = col("size")
    chunk_start = col("stretch") * STRETCH_WORDS
    window_size = least("size", "n_words")
    min_covered = ceil(
        (passage_size + window_size) * min_similarity / (1 + min_similarity)
        - ROUNDING_TOLERANCE
    ).cast("int")
    # Assign each hit to every chunk in which a window containing it could start.
    chunk_ids_sql = f"sequence(int(greatest(at + {width} - size, 0) DIV {STRETCH_WORDS}), int(at DIV {STRETCH_WORDS}))"
    covered_positions = flatten(
        transform(sort_array("hits"), lambda pos: sequence(pos, pos + width - 1))
    )
    grouped_hits = (
        hits.withColumn("stretch", explode(expr(chunk_ids_sql)))
        .groupBy("row_key", "stretch", "n_words", "size")
        .agg(collect_set("at").alias("hits"))
        .filter(size("hits") * width >= min_covered)
    )

    def get_starts_for_position(positions: Column, i: Column) -> Column:
        """Return the starts of windows with enough covered words, the first of which is at ``positions[i]``."""
        earliest = greatest(
            chunk_start,
            get(positions, i - 1) + 1,
            positions[i + min_covered - 1] - window_size + 1,
        )
        return inclusive_range(
            earliest,
            least(
                positions[i],
                col("n_words") - window_size,
                chunk_start + STRETCH_WORDS - 1,
            ),
        )

    def get_all_starts(positions: Column) -> Column:
        return flatten(
            transform(
                inclusive_range(0, size(positions) - min_covered),
                lambda i: get_starts_for_position(positions, i),
            )
        )

    starts = bind_once(array_distinct(covered_positions), get_all_starts)
    return grouped_hits.select(
        "row_key", "stretch", "size", starts.alias("starts")
    ).filter("size(starts) > 0")


def _extract_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Return one row per window start, with ``row_key``, ``first_word`` and the ``window`` word array."""
    starts_by_chunk = starts.groupBy("row_key", "stretch").agg(
        collect_list(struct("size", "starts")).alias("wanted")
    )
    chunk_start = (col("stretch") * STRETCH_WORDS).alias("first")
    chunk_words = F.slice(
        split_normalized_words(col("text")),
        chunk_start + 1,
        STRETCH_WORDS + array_max("wanted.size"),
    )
    return (
        texts.join(prepare_lookup(starts_by_chunk), "row_key")
        .select("row_key", "wanted", chunk_start, chunk_words.alias("words"))
        .select("row_key", "first", "words", inline_outer("wanted"))
        .withColumn("first_word", explode_outer("starts"))
        .selectExpr(
            "row_key",
            "first_word",
            "slice(words, first_word - first + 1, size) AS window",
            "size AS sought",
        )
    )


def _find_candidate_passages(
    windows: DataFrame, passages: DataFrame, radius: int, min_similarity: float
) -> DataFrame:
    """Return each ``passage_id`` within the radius and its ``distance``, per distinct :data:`FINGERPRINT_COLUMNS`."""
    flip_masks = [
        mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= radius // N_BLOCKS
    ]
    index = (
        passages.selectExpr(
            "passage_id", "size", "fingerprint AS target", "second AS second_target"
        )
        .withColumn("block", explode(_split_into_blocks("target")))
        .withColumn("flip", explode(lit(flip_masks)))
        .withColumn("block", expr("block ^ flip"))
    )
    probes = materialize(windows.select(FINGERPRINT_COLUMNS).distinct()).withColumn(
        "block", explode(_split_into_blocks("fingerprint"))
    )
    max_total_distance = _max_hamming_distance(min_similarity, 2 * FINGERPRINT_BITS)
    return (
        index.join(broadcast_if_small(probes), ["size", "block"])
        .withColumn("distance", expr("bit_count(fingerprint ^ target)"))
        .filter(
            f"distance <= {radius} AND distance + bit_count(second ^ second_target) <= {max_total_distance}"
        )
        .select(*FINGERPRINT_COLUMNS, "passage_id", "distance")
        .distinct()
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    min_similarity: float,
    radius: int | None,
    min_line_words: int,
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    radius = compute_hamming_radius(min_similarity) if radius is None else radius
    items = materialize(
        _extract_passages(benchmark, min_line_words).withColumn(
            "passage_id", xxhash64("passage")
        )
    )
    effective_width = least(size("passage"), lit(width))
    widths = sorted({width, *items.agg(collect_set(effective_width)).first()[0]})
    matches = [
        _find_matches_at_width(
            docs, items.filter(effective_width == w), w, min_similarity, radius
        )
        for w in widths
    ]
    return reduce(DataFrame.union, matches)


def _find_matches_at_width(
    docs: DataFrame, items: DataFrame, width: int, min_similarity: float, radius: int
) -> DataFrame:
    passages = materialize(
        _with_fingerprints(items.select("passage_id", "passage").distinct(), "passage")
    )
    texts = select_id_and_text(docs).select(_row_key().alias("row_key"), "text")
    starts = _find_window_starts(
        _find_shingle_hits(texts, passages, width), width, min_similarity
    )
    # A text shorter than a passage forms a single window, which is still compared with passages of the target size.
    windows = materialize(
        _with_fingerprints(_extract_windows(texts, starts), "window").withColumn(
            "size", col("sought")
        )
    )

    candidates = prepare_lookup(
        _find_candidate_passages(windows, passages, radius, min_similarity)
    )
    candidate_passages = prepare_lookup(
        passages.join(candidates, "passage_id", "left_semi").select(
            "passage_id", "passage"
        )
    )
    scored = windows.join(candidates, FINGERPRINT_COLUMNS).join(
        candidate_passages, "passage_id"
    )
    scored = scored.select(
        "row_key",
        "passage_id",
        shingle_similarity(col("window"), col("passage"), width).alias("similarity"),
        "distance",
        col("first_word").cast("bigint"),
        size("window").cast("bigint").alias("n_words"),
    )
    rank_key = struct(
        "similarity",
        "n_words",
        (-col("first_word")).alias("earliness"),
        "first_word",
        "distance",
    )
    best_matches = scored.groupBy("row_key", "passage_id").agg(
        F.max(rank_key).alias("best")
    )
    verified = best_matches.select("row_key", "passage_id", "best.*").filter(
        col("similarity") >= min_similarity
    )
    with_item_ids = verified.join(
        broadcast_if_small(items.select("passage_id", "item_id")), "passage_id"
    )
    return with_item_ids.withColumn("doc_id", col("row_key.id"))
