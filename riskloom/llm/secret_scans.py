"""Detect credentials in text using known patterns and token efficiency.

A tokenizer trained on text encodes words and names as long tokens, but random strings as tokens of one or two
characters. A long contiguous string with few characters per token is therefore flagged, unless it matches a digest or
identifier format, since those look just as random but are not credentials.
"""

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from riskloom.llm import kernels
from riskloom.llm.tokens import BYTE_LEVEL_PATTERN

# Maps each secret kind to a regex whose only group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)
MIN_CHARS = 16
# Random Base64 has about 1.3 characters per token and random hex about 1.7; words and names have 2.5 or more.
MAX_CHARS_PER_TOKEN = 2.0
# Encoding time is quadratic in word length, so longer strings are tokenized in chunks.
CHUNK_CHARS = 512
NAME_PART = r"(?>[a-z]+|[A-Z]+(?![a-z]))?+(?:[A-Z][a-z]{2,}+)*+[0-9]*+"
# A string that fully matches one of these patterns is not flagged for looking random.
ALLOWLIST_PATTERNS = {
    "words and numbers, as in names and paths": rf"{NAME_PART}(?:[-_/+]{NAME_PART})*+=*",
    "MD5 to SHA-512 in hex": r"(?:.*[-_/]|0x)?(?i:[0-9a-f]{32}(?:[0-9a-f]{8}|[0-9a-f]{24}|(?:[0-9a-f]{32}){1,3})?)",
    "integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-.*",
    "UUID": r"(?:.*[-_/])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?:/[a-z/]*)?",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "IBAN": r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}",
    "compact timestamp": r"[0-9-]{8,10}T[0-9-]{4,12}Z?",
}
ALLOWLIST_REGEX = re.compile(
    "|".join(f"(?:{pattern})" for pattern in ALLOWLIST_PATTERNS.values())
)
# Prefixes that introduce a digest in another encoding, or the payload of a data URI.
ALLOWLIST_PREFIX_REGEX = re.compile(
    r"""(?i)(?:(?:md5|sha-?[0-9]{1,3}|checksum|digest|etag)["']? ?[:=] ?["']?|;base64,)\Z"""
)
PREFIX_LOOKBACK_CHARS = 16
REDACTION_MARKER = "[SECRET]"
SECRETS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, chars_per_token double>>"
)
SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chars_per_token": pa.float64(),
    }
)


class SecretSpan(NamedTuple):
    """The span of a detected secret, as zero-based code point offsets with an exclusive ``end``."""

    kind: str
    start: int
    end: int
    chars_per_token: float


def default_vocabulary_file() -> str:
    """Return the path of the byte-level ``tiktoken`` rank file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_secrets(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_chars: int = MIN_CHARS,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``chars_per_token`` of each match in ``text``.

    The kinds are ``assign`` (a value assigned to a password, secret, token or API key), ``access`` (a cloud access key
    id), ``hex`` (24 or more lowercase hex digits) and ``random`` (a Base64-like string of at least ``min_chars`` that
    falls below ``max_chars_per_token`` and matches none of the :data:`ALLOWLIST_PATTERNS`). Secrets of different kinds
    may overlap. They are sorted by start offset, then by kind in the order above. ``vocabulary_file`` is a ``tiktoken``
    rank file on the driver; it is broadcast to the executors.

    With ``whole_assignments``, an ``assign`` span starts at the key, such as "password", instead of at the value.

    This is a single projection with no shuffle. Texts are never truncated, and null or empty texts have no secrets.
    An existing ``secrets`` column is replaced. Duplicate rows, null ids and empty tables pass through.
    """

    def to_secrets_array(
        texts: pa.Array, secrets_by_text: list[list[SecretSpan]]
    ) -> pa.Array:
        return pa.array(secrets_by_text, pa.list_(SECRET_TYPE))

    secrets = _build_scan_column(
        docs,
        to_secrets_array,
        SECRETS_SCHEMA,
        vocabulary_file,
        max_chars_per_token,
        min_chars,
        whole_assignments,
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    min_chars: int = MIN_CHARS,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace the secrets detected by :func:`scan_secrets` with ``marker``, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null texts stay null.
    """

    def redact_batch(
        texts: pa.Array, secrets_by_text: list[list[SecretSpan]]
    ) -> pa.Array:
        replacements = [
            _redact(texts[i].as_py(), secrets, marker)
            for i, secrets in enumerate(secrets_by_text)
            if secrets
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, secrets_by_text), pa.bool_()),
            pa.array(replacements, texts.type),
        )

    redacted_text = _build_scan_column(
        docs, redact_batch, "string", vocabulary_file, max_chars_per_token, min_chars
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _build_scan_column(
    docs: DataFrame,
    postprocess: Callable,
    result_type: str,
    vocabulary_file: str | None,
    max_chars_per_token: float,
    min_chars: int,
    use_full_match: bool = False,
) -> Column:
    with open(vocabulary_file or default_vocabulary_file(), "rb") as source:
        ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
            zlib.compress(source.read(), 1)
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return postprocess(
            texts,
            _find(
                texts,
                _load_encoding(ranks_broadcast.value),
                max_chars_per_token,
                min_chars,
                use_full_match,
            ),
        )

    return kernels.map_texts(scan_batch, col("text"), result_type)


@lru_cache(maxsize=1)
def _load_encoding(compressed_ranks: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, zlib.decompress(compressed_ranks).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(text index, match)`` for every match, prefiltering texts with Arrow's much faster regex search."""
    regex = re.compile(pattern, re.ASCII)
    for text_idx in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(False)
    ).tolist():
        for match in regex.finditer(texts[text_idx].as_py()):
            yield text_idx, match


def _is_allowlisted(match: re.Match) -> bool:
    prefix_start = max(0, match.start() - PREFIX_LOOKBACK_CHARS)
    return bool(
        ALLOWLIST_REGEX.fullmatch(match[0])
        or ALLOWLIST_PREFIX_REGEX.search(match.string, prefix_start, match.start())
    )


def _find(
    texts: pa.Array,
    encoding: tiktoken.Encoding,
    max_chars_per_token: float,
    min_chars: int,
    use_full_match: bool,
) -> list[list[SecretSpan]]:
    def chars_per_token(string: str) -> float:
        chunks = (
            string[start : start + CHUNK_CHARS]
            for start in range(0, len(string), CHUNK_CHARS)
        )
        return len(string) / sum(
            len(encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    secrets_by_text = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for text_idx, match in _find_matches(texts, pattern):
            if len(match[1]) >= min_length:
                secrets_by_text[text_idx].append(
                    SecretSpan(
                        kind,
                        *match.span(0 if use_full_match else 1),
                        chars_per_token(match[1]),
                    )
                )
    for text_idx, candidate in _find_matches(
        texts, f"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
    ):
        if (
            not _is_allowlisted(candidate)
            and (ratio := chars_per_token(candidate[0])) < max_chars_per_token
        ):
            secrets_by_text[text_idx].append(
                SecretSpan(RANDOM_KIND, *candidate.span(), ratio)
            )
    return [
        sorted(secrets, key=lambda secret: secret.start) for secrets in secrets_by_text
    ]


def _redact(text: str, secrets: list[SecretSpan], marker: str) -> str:
    segments = [text[: secrets[0].start]]
    redacted_end = secrets[0].end
    for secret in secrets:
        if secret.start > redacted_end:
            segments.append(text[redacted_end : secret.start])
        redacted_end = max(redacted_end, secret.end)
    return marker.join([*segments, text[redacted_end:]])
