"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

The lexicon is learned from labelled documents by selecting words and stems that are far more frequent in toxic ones.
A hit's score decays with edit distance, drops sharply inside quotation marks or near a reporting word, and increases
near a second-person pronoun. Logistic regression converts a text's hits into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskloom.llm import kernels
from riskloom.llm.columns import (
    inclusive_range,
    shingles,
    split_words,
    with_struct_fields,
)
from riskloom.llm.examples import sample_labelled_texts
from riskloom.llm.lexicon import NO_TERM, Term, matcher, default_max_edits
from riskloom.runtime import materialize, parallelism

OPENING_QUOTES = "\"'“‘«„»"
CLOSING_QUOTES = "\"'”’»“«"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»„¡¿…–—"
# Reported-speech and direct-address markers in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says called calls wrote quoted quote word words term slur phrase insult "
    "sagte nannte schrieb zitiert wort begriff dit appelé écrit cité mot terme dijo llamó escribió palabra término"
).split()
SECOND_PERSON = "you your you're youre yourself u dich dir dein deine bist tu toi vous tú usted eres".split()
CONTEXT_WORDS = 8
EDIT_FACTOR = 0.8
QUOTED_FACTOR = 0.1
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
# The density feature is capped at this many weighted hits per word.
SATURATING_DENSITY = 0.02
DOCUMENTS_PER_CLASS = 5000
# Minimum toxic-to-clean frequency ratio and minimum G statistic for a term to be selected.
MIN_RATIO, MIN_EVIDENCE = 20.0, 16.0
SHORTEST_STEM = 3
LONGEST_STEM = 8
MIN_STEM_WORDS = 3
FOLDS = 4
# Initial values and prior mean for the logistic regression: the intercept, then one coefficient per feature.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 3.0)
PRIOR_STRENGTH = 0.2
SCAN_SCHEMA = (
    "struct<n_words bigint, abuse double, "
    "hits array<struct<word_no bigint, word string, term string, edits int, context double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lower-case ``terms`` and the logistic regression coefficients (``curve``) that score its hits."""

    terms: tuple[Term, ...]
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS

    def scan(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``hits`` with their context weights, and ``abuse``, the total hit score."""
        return kernels.map_texts(
            partial(_scan_texts, terms=self.terms), text, SCAN_SCHEMA
        )

    def probability(self, scan: Column) -> Column:
        """Return the probability that a scanned text is toxic."""
        return 1 / (
            1
            + exp(
                -sum(
                    coef * feature
                    for coef, feature in zip(self.curve, _build_features(scan))
                )
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    per_class: int = DOCUMENTS_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on about ``per_class`` texts per label, extending ``known_terms`` with all significant terms.

    The regression is fitted on out-of-fold hits, so it does not overestimate how well the lexicon generalizes to
    unseen texts. Without usable labels, the model falls back to the known terms and the prior coefficients.
    """
    examples = materialize(
        _deduplicate_by_minhash(sample_labelled_texts(docs, labels, label, per_class))
    )
    counts = materialize(
        examples.select(
            "fold",
            "label",
            explode(kernels.map_texts(_distinct_words, col("text"), "array<string>")),
        )
        .groupBy(col("col").alias("text"))
        .agg(
            *[
                _out_of_fold_counts(name, col("label") == value)
                for name, value in (("toxic", 1), ("clean", 0))
            ]
        )
    )
    selected = _select_predictive_terms(counts)
    seed_terms = [
        Term(word.lower(), max_edits=default_max_edits(word)) for word in known_terms
    ]
    max_edits, benign_words = _fit_edit_tolerances(
        counts, [row for row in selected if row.left_out == FOLDS], seed_terms
    )

    def build_out_of_fold_model(fold: int) -> ToxicityModel:
        fold_terms = [row for row in selected if row.left_out == fold]
        learned_terms = [
            Term(row.text, 1.0, max_edits.get((row.text, row.is_stem), 0), row.is_stem)
            for row in fold_terms
        ]
        allowlist = [
            Term(word["text"], 0.0) for word in benign_words if word["clean"][fold]
        ]
        return ToxicityModel((*seed_terms, *sorted(learned_terms), *sorted(allowlist)))

    def featurize_fold(fold: int) -> DataFrame:
        features = array(
            *_build_features(build_out_of_fold_model(fold).scan(col("text")))
        )
        return examples.filter(col("fold") == fold).select(
            features.alias("features"), "label", "weight"
        )

    samples = sorted(
        reduce(DataFrame.union, map(featurize_fold, range(FOLDS))).collect()
    )
    return ToxicityModel(
        build_out_of_fold_model(FOLDS).terms, _fit_logistic_regression(samples)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the lexicon ``hits`` to every row, based only on its full ``text``.

    A null or empty text has no hits and gets the lowest score. Existing columns with these names are overwritten.
    Duplicate rows, null ids and empty tables pass through.
    """
    scan = model.scan(col("text"))
    return with_struct_fields(
        docs, struct(model.probability(scan).alias("score"), scan["hits"].alias("hits"))
    )


def _build_features(scan: Column) -> list[Column]:
    density = scan["abuse"] / greatest(scan["n_words"], lit(1)) / SATURATING_DENSITY
    return [lit(1.0), log1p(scan["abuse"]), sqrt(least(density, lit(1.0)))]


def _fit_logistic_regression(samples: list[Row]) -> tuple[float, ...]:
    """Fit weighted logistic regression by damped Newton steps, with a Gaussian prior around ``PRIOR_COEFFICIENTS``."""
    features = np.array([sample.features for sample in samples]).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    labels = np.array([sample.label for sample in samples])
    weights = np.array([sample.weight for sample in samples])
    coefs = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + PRIOR_STRENGTH * (
            coefs - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.linalg.norm(step))
    return tuple(coefs.tolist())


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates by MinHash, so rare words in a heavily duplicated toxic text are not learned as toxic."""
    minhash = coalesce(
        array_min(shingles(split_words(col("text")), 5)), xxhash64("text")
    )
    first_doc = F.min(struct("doc_id", "text", "weight")).alias("first")
    deduplicated = examples.groupBy(minhash.alias("family"), "label").agg(first_doc)
    with_folds = deduplicated.select(
        "first.text", "first.weight", "label", pmod("family", FOLDS).alias("fold")
    )
    return with_folds.repartition(parallelism(examples.sparkSession))


def _out_of_fold_counts(name: str, condition: Column) -> Column:
    """Return an array with one out-of-fold count per fold, followed by the count over all folds."""
    return array(
        *[count_if(condition & (col("fold") != fold)) for fold in range(FOLDS + 1)]
    ).alias(name)


def _sum_fold_counts(name: str) -> Column:
    return array(*[F.sum(col(name)[fold]) for fold in range(FOLDS + 1)]).alias(name)


def _select_predictive_terms(counts: DataFrame) -> list[Row]:
    """Select significant words and stems per ``left_out`` fold, each with its false-positive budget (``spare``)."""
    stem_lengths = inclusive_range(
        SHORTEST_STEM, least(length("text"), lit(LONGEST_STEM))
    )
    stems = (
        counts.withColumn("length", explode(stem_lengths))
        .groupBy(left("text", "length").alias("text"))
        .agg(
            _sum_fold_counts("toxic"),
            _sum_fold_counts("clean"),
            count_if(col("toxic")[FOLDS] > 0).alias("n_words"),
        )
        .filter(col("n_words") >= MIN_STEM_WORDS)
    )
    terms = counts.withColumn("is_stem", lit(False)).union(
        stems.withColumn("n_words", lit(True))
    )
    totals = counts.agg(_sum_fold_counts("toxic"), _sum_fold_counts("clean")).first()
    base_rates = [
        ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 2)
        for toxic, clean in zip(*totals)
    ]

    fold = col("left_out")
    toxic = col("toxic")[fold]
    clean = col("clean")[fold]
    base_rate = lit(base_rates)[fold]
    cells = (
        (toxic, (toxic + clean) * base_rate),
        (clean, (toxic + clean) * (1 - base_rate)),
    )
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    fp_budget = toxic * (1 - base_rate) / base_rate / MIN_RATIO - clean - 0.5
    return (
        terms.withColumn("left_out", explode(sequence(lit(0), lit(FOLDS))))
        .select(
            "left_out",
            "text",
            "is_stem",
            g_statistic.alias("evidence"),
            fp_budget.alias("spare"),
        )
        .filter((col("evidence") >= MIN_EVIDENCE) & (col("spare") >= 0))
        .collect()
    )


def _fit_edit_tolerances(
    counts: DataFrame, selected: list[Row], seed_terms: list[Term]
) -> tuple[dict[tuple, int], list[dict]]:
    """Return the maximum edit distance for each learned word and stem, and the benign words that fuzzy-match a term.

    Words from the clean examples are allowlisted, so only unseen benign words can be false positives. Their frequency
    is estimated from the words seen exactly once (Good 1953), and a term's edit distance is reduced until it meets its
    false-positive budget. Words that stop matching one term may match another, so this repeats until all budgets are met.
    """
    fp_budgets = {(row.text, row.is_stem): row.spare for row in selected}
    max_edits = {key: default_max_edits(key[0]) for key in sorted(fp_budgets)}

    def build_lexicon() -> tuple[Term, ...]:
        return (
            *seed_terms,
            *(
                Term(text, 1.0, limit, is_stem)
                for (text, is_stem), limit in max_edits.items()
            ),
        )

    nearest = kernels.map_texts(
        partial(_nearest_terms, terms=build_lexicon()),
        col("text"),
        "struct<term int, edits int>",
    )
    clean_words = counts.select(
        "text", "clean", col("clean")[FOLDS].alias("uses")
    ).filter("uses > 0")
    fuzzy_matches = (
        with_struct_fields(clean_words, nearest).filter("edits > 0").toArrow()
    )
    words = fuzzy_matches["text"].combine_chunks()
    is_singleton = fuzzy_matches["uses"].to_numpy() == 1
    while True:
        term_ids, _ = matcher(build_lexicon()).match(words)
        is_match = term_ids != NO_TERM
        fp_counts = np.bincount(
            term_ids[is_match & is_singleton],
            minlength=len(seed_terms) + len(max_edits),
        )[len(seed_terms) :]
        over_budget = [
            key
            for key, fp_count in zip(max_edits, fp_counts)
            if fp_count > fp_budgets[key]
        ]
        if not over_budget:
            return max_edits, fuzzy_matches.filter(is_match).to_pylist()
        max_edits.update({key: max_edits[key] - 1 for key in over_budget})


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)


def _nearest_terms(words: pa.Array, terms: tuple[Term, ...]) -> pa.Array:
    term_ids, edits = matcher(terms).match(words)
    return kernels.to_struct_array(term=term_ids, edits=edits)


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = kernels.WordBatch(texts)
    normalized = _normalize_words(words.vocabulary).dictionary_encode()
    vocab_size = max(1, len(normalized.dictionary))
    text_no, word_ids = np.divmod(
        np.unique(
            words.text_no * vocab_size + normalized.indices.to_numpy()[words.ids]
        ),
        vocab_size,
    )
    non_empty = pc.not_equal(normalized.dictionary, "").to_numpy(False)[word_ids]
    return kernels.group_values_by_text(
        normalized.dictionary.take(word_ids[non_empty]),
        text_no[non_empty],
        words.n_texts,
    )


def _scan_texts(texts: pa.Array, terms: tuple[Term, ...]) -> pa.Array:
    words = kernels.WordBatch(texts)
    normalized = _normalize_words(words.vocabulary)
    term_ids, edits = matcher(terms).match(normalized)
    weights = np.where(
        term_ids == NO_TERM,
        0,
        np.array([*(term.weight for term in terms), 0.0])[term_ids],
    )
    hit_indices = np.flatnonzero((weights > 0)[words.ids])
    word_ids = words.ids[hit_indices]
    text_no = words.text_no[hit_indices]
    context = _context_weights(words, normalized, hit_indices)
    hits = kernels.to_struct_array(
        word_no=words.position[hit_indices],
        word=normalized.take(word_ids),
        term=pa.array([term.text for term in terms], pa.string()).take(
            term_ids[word_ids]
        ),
        edits=edits[word_ids],
        context=context,
    )
    abuse = np.bincount(
        text_no,
        weights[word_ids] * EDIT_FACTOR ** edits[word_ids] * context,
        words.n_texts,
    ).astype(float)
    return kernels.to_struct_array(
        n_words=words.counts,
        abuse=abuse,
        hits=kernels.group_values_by_text(hits, text_no, words.n_texts),
    )


def _context_weights(
    words: kernels.WordBatch, normalized: pa.Array, hit_indices: np.ndarray
) -> np.ndarray:
    """Compute each hit's context weight from up to ``CONTEXT_WORDS`` words on either side within the same text."""
    offsets = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    in_bounds = (-offsets <= words.position[hit_indices, None]) & (
        offsets < words.remaining[hit_indices, None]
    )
    context_ids, inverse = np.unique(
        words.ids[
            np.where(in_bounds, hit_indices[:, None] + offsets, hit_indices[:, None])
        ],
        return_inverse=True,
    )

    def to_window_mask(word_mask: pa.Array) -> np.ndarray:
        return word_mask.to_numpy(False)[inverse].reshape(in_bounds.shape) & in_bounds

    raw_context = words.vocabulary.take(context_ids)
    normalized_context = normalized.take(context_ids)
    opens_quote = to_window_mask(
        pc.match_substring_regex(raw_context, rf"^[(\[]*[{OPENING_QUOTES}]")
    )
    closes_quote = to_window_mask(
        pc.match_substring_regex(raw_context, rf"[{CLOSING_QUOTES}][.,;:!?)\]]*$")
    )
    # A hit is quoted if a quotation opens at or before it, does not close before it, and closes at or after it.
    last_opened = np.where(opens_quote & (offsets <= 0), offsets, -np.inf).max(axis=1)
    last_closed = np.where(
        closes_quote
        & (offsets < 0)
        & to_window_mask(pc.not_equal(normalized_context, "")),
        offsets,
        -np.inf,
    ).max(axis=1)
    quoted = (last_opened > last_closed) & (closes_quote & (offsets >= 0)).any(axis=1)
    addressed = to_window_mask(
        pc.is_in(normalized_context, pa.array(SECOND_PERSON))
    ).any(axis=1)
    reported = to_window_mask(
        pc.is_in(normalized_context, pa.array(REPORTING_WORDS))
    ).any(axis=1)
    return np.select(
        [quoted, addressed, reported],
        [QUOTED_FACTOR, ADDRESSED_FACTOR, REPORTED_FACTOR],
        1.0,
    )
