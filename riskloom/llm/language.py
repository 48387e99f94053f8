"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored with a naive Bayes model over character
n-grams. Viterbi decoding then finds the best label sequence for the whole text, penalizing each language switch.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from riskloom.llm import kernels
from riskloom.llm.columns import with_struct_fields
from riskloom.llm.examples import sample_classes
from riskloom.runtime import ship_package_for

UNDETERMINED = "und"
# Unicode ranges of the common scripts. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "latin": [
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
}
NO_LETTER, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
GRAM_BITS = 17
N_GRAMS = 2**GRAM_BITS
NO_GRAM = 0
LONGEST_GRAM = 4
# Interpolation weight of the pooled n-gram distribution. Avoids zero probabilities for n-grams unseen in a language.
POOLED_SMOOTHING_WEIGHT = 0.02
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 12.0
DOCUMENTS_PER_LANGUAGE = 5000
MIN_SCORE = 0.5
# Limits the Viterbi lattice size: bytes of text per batch times the number of languages.
LATTICE_BYTES = 8 * 1024**2
RESULT_SCHEMA = "struct<lang_pred string, score double, spans array<struct<lang string, first_word bigint, n_words bigint>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, script masks and log probabilities of hashed n-grams."""

    languages: list[str]
    log_priors: np.ndarray
    scripts: np.ndarray
    log_shares: np.ndarray

    def identify(self, text: Column, switch_penalty: float = SWITCH_PENALTY) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``spans``; see :func:`identify_languages`."""
        max_bytes = LATTICE_BYTES // max(4, len(self.languages))
        return kernels.map_texts(
            partial(self._identify, penalty=switch_penalty),
            text,
            RESULT_SCHEMA,
            max_bytes,
        )

    def _identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = kernels.WordBatch(texts)
        n_texts = len(texts)
        features = _Spelling(words.vocabulary)
        alpha_indices = np.flatnonzero(features.script[words.ids] != NO_LETTER)
        word_ids = words.ids[alpha_indices]
        text_idx = words.text_no[alpha_indices]
        word_counts = np.bincount(text_idx, minlength=n_texts)

        scores = self._word_scores(features).take(word_ids, axis=1)
        scores[:, kernels.mark_run_starts(text_idx)] += self.log_priors[:, None]
        path = viterbi(scores, word_counts, penalty)

        n_languages = len(self.languages)
        lang_counts = np.bincount(
            text_idx * n_languages + path, minlength=n_texts * n_languages
        )
        top_lang = lang_counts.reshape(n_texts, n_languages).argmax(axis=1)
        is_top_lang = (path == top_lang[text_idx]) & self.scripts[
            path, features.script[word_ids]
        ]
        log_odds = np.stack(
            [
                np.bincount(text_idx[is_top_lang], row[is_top_lang], n_texts)
                for row in scores
            ]
        )
        odds = np.exp(log_odds - log_odds.max(axis=0))
        coverage = np.bincount(text_idx[is_top_lang], minlength=n_texts) / np.maximum(
            word_counts, 1
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        bounds = np.append(
            np.flatnonzero(kernels.mark_run_starts(path, text_idx)), len(path)
        )
        first = words.position[alpha_indices[bounds[:-1]]]
        last = words.position[alpha_indices[bounds[1:] - 1]]
        spans = kernels.to_struct_array(
            lang=labels.take(path[bounds[:-1]]),
            first_word=first,
            n_words=last - first + 1,
        )
        return kernels.to_struct_array(
            lang_pred=labels.take(np.where(word_counts > 0, top_lang, n_languages)),
            score=coverage * odds[top_lang, np.arange(n_texts)] / odds.sum(axis=0),
            spans=kernels.group_values_by_text(spans, text_idx[bounds[:-1]], n_texts),
        )

    def _word_scores(self, features: "_Spelling") -> np.ndarray:
        """Return log odds relative to the best language, by language and word. Words in unknown scripts score 0."""
        ngrams = features.grams()
        is_candidate = self.scripts[:, features.script]
        scores = np.full(is_candidate.shape, -np.inf, np.float32)
        for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
            log_likelihoods = np.add.reduceat(
                sum(map(self.log_shares[lang_idx].take, ngrams)), features.offsets[:-1]
            )
            scores[lang_idx] = np.where(
                is_candidate[lang_idx], log_likelihoods / LONGEST_GRAM, -np.inf
            )
        scores[:, ~is_candidate.any(axis=0)] = 0
        scores -= scores.max(axis=0)
        return np.where(is_candidate, np.maximum(scores, -MAX_WORD_EVIDENCE), scores)


def fit_language_model(
    docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on a sample of about ``per_language`` full texts for each value of ``lang``.

    Each language adds 0.5 MB to the model. Rows with a null id, text or language are ignored. If no rows remain, the
    model contains only ``und``.
    """
    labelled_df = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).dropna()
    doc_counts = dict(labelled_df.groupBy("label").count().collect())
    if not doc_counts:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros(1),
            np.zeros((1, N_SCRIPTS), bool),
            np.zeros((1, N_GRAMS)),
        )
    languages = sorted(doc_counts)
    sparse_counts = (
        sample_classes(labelled_df, doc_counts, per_language)
        .select("label", make_valid_utf8("text").alias("text"))
        .mapInArrow(
            ship_package_for(partial(_count_features, languages=languages)),
            "cell bigint, n double",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), N_SCRIPTS + N_GRAMS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    counts[:, [NO_LETTER, N_SCRIPTS + NO_GRAM]] = 0
    script_freqs, ngram_freqs = (
        x / np.maximum(x.sum(axis=1, keepdims=True), 1)
        for x in np.hsplit(counts, [N_SCRIPTS])
    )
    probs = (
        1 - POOLED_SMOOTHING_WEIGHT
    ) * ngram_freqs + POOLED_SMOOTHING_WEIGHT * ngram_freqs.mean(axis=0)
    log_probs = np.log(probs, out=np.zeros_like(probs), where=probs > 0).astype(
        np.float32
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, script_freqs >= MIN_SCRIPT_SHARE, log_probs
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed only from each row's full ``text``.

    ``spans`` are runs of a single language, with zero-based positions in whitespace-separated words. ``lang_pred``
    is the language with the most words; ties are broken alphabetically. ``score`` is the fraction of letter-containing
    words in that language, multiplied by its probability given those words. Text entirely in an unknown script
    scores 0. Null text or text without letters yields ``und`` with score 0 and no spans.

    Existing columns with the same names are overwritten. Duplicate rows, null ids and empty DataFrames pass through.
    """
    return with_struct_fields(docs, model.identify(col("text"), switch_penalty))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If it is omitted and the model has no trained languages,
    every row whose text contains a letter is kept.
    """
    if model.languages == [UNDETERMINED] and not languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    prediction = model.identify(col("text"))
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def viterbi(scores: np.ndarray, word_counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return the most likely state sequence for a batch of concatenated texts.

    ``scores`` has shape (states, words), and ``word_counts`` gives the length of each text. Decoding is vectorized
    across texts sorted by descending length, so the loops run only once per word of the longest text.
    """
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
    step = np.arange(len(text_idx)) - kernels.counts_to_offsets(word_counts)[text_idx]
    step_offsets = kernels.counts_to_offsets(np.bincount(step))
    lattice_idx = step_offsets[step] + length_rank[text_idx]
    lattice = np.empty_like(scores, order="C")
    lattice[:, lattice_idx] = scores
    # Offsets for each transition: start of the previous step, then start and end of the current step.
    step_bounds = [
        memoryview(bounds)
        for bounds in (step_offsets[:-2], step_offsets[1:-1], step_offsets[2:])
    ]

    lattice -= lattice.max(axis=0)
    for prev_start, start, stop in zip(*step_bounds):
        step_scores = lattice[:, start:stop]
        step_scores += np.maximum(
            lattice[:, prev_start : prev_start + stop - start], -penalty
        )
        step_scores -= np.maximum.reduce(step_scores)

    path = lattice.argmax(axis=0)
    is_self_transition = lattice >= -penalty
    columns = np.arange(len(lattice_idx))
    for prev_start, start, stop in zip(*map(reversed, step_bounds)):
        prev_slice = slice(prev_start, prev_start + stop - start)
        states = path[start:stop]
        np.copyto(
            path[prev_slice],
            states,
            where=is_self_transition[states, columns[prev_slice]],
        )
    return path[lattice_idx]


@cache
def _build_script_lookup() -> np.ndarray:
    scripts = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * np.strings.isalpha(
        np.arange(len(scripts), dtype="<u4").view("<U1")
    )


class _Spelling:
    """Script and character n-gram features for a vocabulary. Non-letters are treated as word boundaries."""

    def __init__(self, vocabulary: pa.Array):
        code_points, offsets = kernels.to_code_points(
            pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
        )
        scripts = _build_script_lookup()[code_points]
        self.offsets = offsets
        self.script = np.maximum.reduceat(scripts, offsets[:-1])
        self._letters = code_points * (scripts != NO_LETTER)

    def grams(self) -> list[np.ndarray]:
        """Return the hash of the n-gram starting at each character, as one array per n-gram length.

        N-grams that extend past their word or contain no letters are set to ``NO_GRAM``.
        """
        hashes = np.zeros_like(self._letters)
        ngrams = []
        invalid_starts = []
        for shift in range(LONGEST_GRAM):
            hashes = (hashes + np.roll(self._letters, -shift)) * np.uint32(0x9E3779B1)
            ngrams.append((hashes >> (32 - GRAM_BITS)).astype(np.intp))
            for starts in invalid_starts:
                ngrams[-1][starts] = NO_GRAM
            invalid_starts.append(self.offsets[1:] - shift - 1)
        return ngrams


def _count_features(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count scripts and n-grams per language, yielding the non-zero cells of the flattened count matrix."""
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = np.zeros(N_SCRIPTS + N_GRAMS)
            for chunk in kernels.slice_by_bytes(texts):
                words = kernels.WordBatch(texts[chunk])
                features = _Spelling(words.vocabulary)
                word_freqs = np.bincount(words.ids)
                counts[:N_SCRIPTS] += np.bincount(
                    features.script, word_freqs, N_SCRIPTS
                )
                for ngrams in features.grams():
                    counts[N_SCRIPTS:] += np.bincount(
                        ngrams,
                        np.repeat(word_freqs, np.diff(features.offsets)),
                        N_GRAMS,
                    )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(label.as_py()) * len(counts) + nonzero,
                    "n": counts[nonzero],
                }
            )
