"""Tests for secret scanning against reference regexes and injected keys. All credentials here are fake."""

import base64
import hashlib
import re
import string
import uuid
from random import Random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.secret_scans import (
    MAX_CHARS_PER_TOKEN,
    RANDOM_KIND,
    redact_secrets,
    scan_secrets,
)
from riskloom.llm.tokens import default_tokenizer_file
from tests.llm.brute_force import sha256
from tests.llm.corpora import collect_by_id, documents, prose, count_rows_by
from tests.support import to_pandas, read

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
KEY = "q7Zr2XkP9vLm4TbW8nYc3HdJ"


def known_shapes(text: str, whole_matches: bool = False) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts: list[str], **scan_options) -> list[list]:
    rows_by_id = collect_by_id(
        scan_secrets(documents(spark, enumerate(texts)), **scan_options)
    )
    return [rows_by_id[doc_id].secrets for doc_id in range(len(texts))]


def test_known_formats_match_reference_patterns(spark):
    fragments = [
        *[
            "password",
            "PassWd",
            "secret",
            "ſecret",
            "toKen",
            "TOKEN",
            "api_key",
            "apikey",
            "token=",
            "secret: ",
        ],
        *[
            "=",
            ":",
            " ",
            "  ",
            '"',
            "'",
            "\n",
            "é😀",
            "abc",
            "abcdef",
            "AKIA",
            "A1B2C3D4",
            "0123456789ab",
            "x.y/z",
        ],
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    texts += [
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "f" * 24,
        "token=abcde",
        "token=token: abcdefgh",
    ]
    actual = [
        [span[:3] for span in secrets if span.kind != RANDOM_KIND]
        for secrets in run_secret_scan(spark, texts)
    ]
    assert actual == list(map(known_shapes, texts))
    assert {kind for spans in actual[:2000] for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_secrets_with_same_start_offset_are_ordered_by_kind(spark):
    (secrets,) = run_secret_scan(spark, ["😀 token = '9c1e7b3d5f0a8c2e4b6d1f3a7c9'"])
    assert [span[:3] for span in secrets] == [
        ("assign", 11, 38),
        ("hex", 11, 38),
        (RANDOM_KIND, 11, 38),
    ]


def test_detects_random_keys_without_known_format(spark):
    rng = Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets.append(string.ascii_uppercase + "234567")
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        for _ in range(500)
    ]
    scan_results = run_secret_scan(spark, [f"é use {key}, then" for key in keys])
    spans_per_key = [
        [span for span in secrets if span.kind == RANDOM_KIND]
        for secrets in scan_results
    ]
    assert sum(map(bool, spans_per_key)) > 0.97 * len(keys)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for key, spans in zip(keys, spans_per_key):
        assert spans in (
            [],
            [(RANDOM_KIND, 6, 6 + len(key), len(key) / len(tokenizer.encode(key).ids))],
        )


def test_digests_identifiers_and_prose_are_not_flagged_as_random_keys(spark):
    digests = [
        hashlib.new(name, b"made up")
        for name in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
    ]
    encoded = base64.b64encode(digests[3].digest()).decode()
    identifier = uuid.UUID(bytes=digests[0].digest())
    high_entropy = [
        *[digest.hexdigest() for digest in digests],
        *[digests[1].hexdigest().upper(), f"commit/{digests[1].hexdigest()}"],
        *[f"sha256-{encoded}", f"Digest: {encoded}", f";base64,{encoded}"],
        *[str(identifier), f"/{identifier}/a", "01ARZ3NDEKTSV4RRFFQ69G5FAV"],
    ]
    names = [
        "XMLHttpRequestHandler",
        "MAX_RETRY_COUNT_V2",
        "src/main/v2/x_y_z",
        "4000123412341234",
        prose(999, 1),
    ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert all(
        len(text) / len(tokenizer.encode(text).ids) < 1.1 * MAX_CHARS_PER_TOKEN
        for text in high_entropy
    )
    assert not [
        span
        for secrets in run_secret_scan(spark, high_entropy + names)
        for span in secrets
        if span.kind == RANDOM_KIND
    ]


def test_chars_per_token_ratio_applies_when_no_format_matches(spark):
    texts = ["convert2stringAndBack4ever", KEY]
    assert list(map(len, run_secret_scan(spark, texts))) == [0, 1]
    assert list(map(len, run_secret_scan(spark, texts, max_chars_per_token=9))) == [
        1,
        1,
    ]
    assert list(map(len, run_secret_scan(spark, texts, min_chars=25))) == [0, 0]


def test_long_texts_and_character_runs_are_not_truncated(spark):
    blob = base64.b64encode(Random(3).randbytes(600_000)).decode()
    texts = [
        f"{prose(200_000, 4)} {KEY}",
        blob,
        "a-" * 300_000 + "1a",
        "A" * 500_000 + "a",
        "token" + " " * 500_000,
    ]
    ends = [
        [span.end for span in secrets if span.kind == RANDOM_KIND]
        for secrets in run_secret_scan(spark, texts)
    ]
    assert ends[:2] == [[len(texts[0])], [len(blob)]] and ends[3:] == [[], []]


def test_redaction_removes_all_detected_secrets(spark):
    texts = {
        1: f"é password={KEY} and {'0f' * 15}.",
        2: "nothing here",
        3: None,
        4: KEY,
    }
    redacted = redact_secrets(documents(spark, texts))
    assert dict(redacted.collect()) == texts | {
        1: "é password=[SECRET] and [SECRET].",
        4: "[SECRET]",
    }
    assert scan_secrets(redacted).where("size(secrets) > 0").isEmpty()


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.withColumn("secrets", lit("given"))
    scanned = scan_secrets(docs)
    assert scanned.columns == docs.columns and count_rows_by(
        scanned, "doc_id", "text"
    ) == count_rows_by(docs, "doc_id", "text")
    assert scanned.where("size(secrets) = 0").count() == docs.count()
    assert count_rows_by(
        redact_secrets(docs), "doc_id", "text", "secrets"
    ) == count_rows_by(docs, "doc_id", "text", "secrets")
    assert scan_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []


def test_query_hashes_known_format_spans_and_does_not_flag_clean_documents(
    spark, data_dir
):
    result = to_pandas(queries.secret_scan(spark, data_dir)).merge(
        read(data_dir, "documents")
    )
    assert len(result) == len(read(data_dir, "documents")) and result.n_assign.any()
    for row in result.itertuples():
        spans = known_shapes(row.text, whole_matches=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == pattern[0] for s in spans) for pattern in REFERENCE_PATTERNS
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(RANDOM_KIND)
        ] == formatted_spans
        assert spans or not row.spans


def test_query_reports_whole_match_spans_for_edge_case_texts(spark, tmp_path):
    fragments = [
        "PASSWD",
        "Api_Key",
        "ſecret",
        "token",
        "=",
        ": ",
        '"',
        "\0",
        "\r\n",
        "\ufeff",
        "\U0010ffff",
        "abc",
    ]
    fragments += ["AKIA" + "Z" * 8, "Z" * 8, "0123456789ab"]
    rng = Random(5)
    texts = [
        f"😀 token = '{'0f' * 12}'",
        f"{'f' * 23}apikey=abcdef",
        None,
        "",
        f"{'é ' * 600_000}secret=abcdef",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = collect_by_id(queries.secret_scan(spark, str(tmp_path)))
    assert rows_by_id[0].base_sha256 == sha256("assign:2:35,hex:11:35")
    assert rows_by_id[1].base_sha256 == sha256("hex:0:24,assign:23:36")
    for doc_id, text in enumerate(texts):
        spans, row = known_shapes(text or "", whole_matches=True), rows_by_id[doc_id]
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == pattern[0] for s in spans) for pattern in REFERENCE_PATTERNS
        ]
