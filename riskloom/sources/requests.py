"""Decode and validate JSON scoring requests entirely in the JVM.

Each request stays one row with an array of records, so rejecting a request for one invalid record needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode_outer,
    when,
)

from riskloom.sources.schemas import CARD_COLUMNS, CARD_FIELD_NAMES

OPTIONAL_FIELD = "Time"
AMOUNT_FIELD = "Amount"
# Unlike double, variant distinguishes a missing field from null, and a number from a numeric string.
RECORD_SCHEMA = (
    f"struct<{', '.join(f'`{name}` variant' for name in CARD_FIELD_NAMES.values())}>"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects. This is only available as a session config, so request jobs set it first."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``."""
    return requests_df.dropDuplicates(["request_id"])


def _with_json_records(requests_df: DataFrame) -> DataFrame:
    """Add ``json_records``, parsed using the endpoint's payload format. Values that are not JSON objects become null.

    Spark ignores trailing content after the first JSON value. To detect it, the payload is wrapped in an array with
    its own hash as a sentinel that it cannot forge, and is accepted only if the sentinel is parsed back intact.
    """
    wrapped_sql = "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    records_sql = f"""
        CASE WHEN NOT try_variant_get(sealed, '$[1]', 'bigint') <=> xxhash64(payload) THEN NULL
             WHEN endpoint = 'single' THEN array(try_variant_get(sealed, '$[0]', '{RECORD_SCHEMA}'))
             WHEN endpoint = 'batch' THEN try_variant_get(sealed, '$[0].transactions', 'array<{RECORD_SCHEMA}>') END"""
    return (
        requests_df.withColumn("sealed", expr(wrapped_sql))
        .withColumn("json_records", expr(records_sql))
        .drop("sealed")
    )


def _validate_records() -> Column:
    """Map each of ``json_records`` to its numeric values, in :data:`CARD_COLUMNS` order, and its validation errors."""
    names_sql = ", ".join(f"'{name}'" for name in CARD_FIELD_NAMES.values())
    texts_sql = ", ".join(
        f"to_json(record.`{name}`)" for name in CARD_FIELD_NAMES.values()
    )
    error_sql = f"""
        CASE WHEN abs(numbers[i]) < double('inf')
                 THEN if(numbers[i] < 0 AND name = '{AMOUNT_FIELD}', 'negative', NULL)
             WHEN name = '{OPTIONAL_FIELD}' AND coalesce(texts[i], 'null') = 'null' THEN NULL
             WHEN texts[i] IS NULL THEN 'missing'
             ELSE 'not_numeric' END"""
    validated_sql = f"""
        named_struct('numbers', numbers, 'faults', filter(
            transform(array({names_sql}), (name, i) -> named_struct('field_name', name, 'problem', {error_sql})),
            fault -> fault.problem IS NOT NULL))"""
    numbers_sql = "transform(texts, text -> try_cast(text AS double))"
    return expr(
        f"""transform(transform(json_records, record -> array({texts_sql})),
                      texts -> transform(array({numbers_sql}), numbers -> {validated_sql})[0])"""
    )


def decode(requests_df: DataFrame) -> DataFrame:
    """Add ``records`` (null for a malformed payload) and ``is_valid`` (true if well formed with no validation errors).

    For duplicate JSON keys, the last value is used. This requires :func:`allow_duplicate_json_keys`; without it, such
    a payload is treated as malformed.
    """
    is_well_formed = expr(
        "size(json_records) > 0 AND forall(json_records, record -> record IS NOT NULL)"
    )
    return (
        _with_json_records(requests_df)
        .withColumn("records", when(is_well_formed, _validate_records()))
        .withColumn(
            "is_valid",
            expr("forall(records, record -> size(record.faults) = 0) <=> true"),
        )
        .drop("json_records")
    )


def _explode_records(decoded_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per record with a 1-based ``item_no``. A malformed payload yields one row with ``item_no`` 0.

    An inner explode would make Catalyst infer a filter on ``records`` and decode every payload again to apply it.
    """
    exploded_df = decoded_df.select(
        *keep_cols, posexplode_outer("records").alias("position", "record")
    )
    return exploded_df.withColumn("item_no", coalesce(col("position") + 1, lit(0)))


def faults(decoded_df: DataFrame) -> DataFrame:
    """Return one row per validation error: ``request_id``, ``item_no``, ``field_name`` and ``problem``."""
    malformed_error = expr(
        "array(named_struct('field_name', 'payload', 'problem', 'malformed'))"
    )
    return _explode_records(decoded_df, "request_id").select(
        "request_id", "item_no", inline(coalesce("record.faults", malformed_error))
    )


def get_valid_records(decoded_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one typed transaction per valid record, with ``request_id``, ``item_no`` and ``keep_cols``."""
    valid_df = _explode_records(decoded_df, "request_id", *keep_cols).filter(
        "size(record.faults) = 0"
    )
    column_exprs = [
        f"record.numbers[{i}] AS {name}" for i, name in enumerate(CARD_COLUMNS)
    ]
    return valid_df.selectExpr("request_id", "item_no", *keep_cols, *column_exprs)


def get_validation_errors() -> Column:
    """Return all validation errors of a decoded request as one array column, to store alongside its payload."""
    return expr(
        """coalesce(
            flatten(transform(records, (record, i) -> transform(record.faults,
                fault -> named_struct('item_no', i + 1, 'field_name', fault.field_name, 'problem', fault.problem)))),
            array(named_struct('item_no', 0, 'field_name', 'payload', 'problem', 'malformed')))"""
    )
