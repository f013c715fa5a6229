"""Exact deduplication of a stream of Parquet files, using only built-in functions.

The stream's keyed state is stored in RocksDB and has no watermark, so entries are never evicted. For each digest it
holds the id of the first document seen and a locator for its content: the file path and row index. Text is never stored
in the state. When digests match, both texts are fetched by locator and compared in full, so a hash collision cannot
produce a false duplicate.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, current_timestamp

from rollbook.functions.sql import named_exprs, with_exprs
from rollbook.operators.groups import with_group_aggregates
from rollbook.operators.sizing import limit
from rollbook.sources.database import Database, Dataset, latest_release
from rollbook.sources.files import Folder
from rollbook.sources.releases import Append
from rollbook.sources.scratch import stage
from rollbook.streaming.runner import BatchResult, read_stream, run_stream

JOB_NAME = "deduplicate_stream"
LEDGER = "ledger"
SHA_256 = "unhex(sha2({}, 256))"
IGNORED_CHARACTERS = " \t\n\v\f\r"
ROW_LOCATOR = "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    digest: str = SHA_256,
) -> DataFrame:
    """Flag duplicate documents (``doc_id``, ``text``) in the new files at ``source`` and return the full ledger.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. The ledger has one row per input
    row across all runs: ``doc_id``, ``locator``, ``code_points``, ``digest``, the ``first_id`` seen with that digest,
    and ``is_copy``, which is true if the text equals that earlier document's. On a hash collision, ``collision`` holds
    the normalised text; otherwise it is null. ``digest`` is a SQL template with a placeholder for the text.

    The state and ledger are stored under ``output``, or in scratch space if it is omitted. A run with the same output
    resumes from the previous one. Source files must not be moved or modified. Duplicate rows and null ids are
    processed normally, other columns are not read, and empty input produces an empty ledger.
    """
    source_types = dict(spark.read.parquet(source).dtypes)
    documents = Dataset(
        {name: source_types[name] for name in ("doc_id", "text")},
        [Folder(spark, source).uri],
    )
    database = (output and latest_release(spark, output)) or Database(
        spark, {}, job=JOB_NAME
    )
    if database.job != JOB_NAME:
        raise ValueError(
            f"{JOB_NAME} cannot resume from {output}, where another job published last"
        )
    database = replace(database, spark=spark).with_datasets({"documents": documents})

    metadata_columns = named_exprs(
        locator=ROW_LOCATOR,
        code_points="coalesce(length(text), 0)",
        digest=digest.format(_normalised_text_expr()),
    )
    new_rows = read_stream(database, "documents", files_per_batch).select(
        "doc_id", *metadata_columns
    )
    # The micro-batch timestamp is preserved on replay, so the first-seen document does not change.
    timestamped_rows = new_rows.withColumn("seen_at", current_timestamp())
    state = timestamped_rows.groupBy("digest").agg(
        *named_exprs(retained="min(struct(seen_at, locator, doc_id))")
    )

    def process_batch(_: Database, batch: DataFrame) -> BatchResult:
        return BatchResult(
            {LEDGER: Append(_deduplicate_batch(stage(batch, spark), documents))}
        )

    return run_stream(
        database,
        output,
        new_rows.unionByName(state, allowMissingColumns=True),
        process_batch,
    ).read(LEDGER)


def select_canonical_rows(ledger: DataFrame) -> DataFrame:
    """Add each duplicate group's ``group_size``, its canonical row's id (``keep_id``) and a ``kept`` flag to a ledger.

    The canonical row has the most code points, with ties broken by smallest id, nulls last. Exactly one row is kept
    even if several tie on both.
    """
    ranked = with_exprs(
        ledger,
        content="struct(digest, collision)",
        merit="named_struct('shortness', -code_points, 'anonymous', doc_id IS NULL, 'doc_id', doc_id, 'at', locator)",
    )
    grouped = with_group_aggregates(
        ranked, ["content"], "locator", group_size="count(*)", best="min(merit)"
    )
    return grouped.select(
        *ledger.columns,
        "group_size",
        *named_exprs(keep_id="best.doc_id", kept="merit = best"),
    )


def _normalised_text_expr() -> str:
    expr = "coalesce(text, '')"
    for character in IGNORED_CHARACTERS:
        expr = f"replace({expr}, char({ord(character)}))"
    return expr


def _deduplicate_batch(batch: DataFrame, documents: Dataset) -> DataFrame:
    """Build the ledger rows for a micro-batch that contains new rows and the state entries for their digests."""
    with_first_seen = with_group_aggregates(
        batch, ["digest"], "locator", first="min(retained)"
    )
    new_rows = stage(with_first_seen.filter("retained IS NULL").drop("retained"))
    candidates = new_rows.filter("locator != first.locator")
    texts = _fetch_content(
        candidates.selectExpr(
            "explode(array(locator, first.locator)) AS locator"
        ).distinct(),
        documents,
    )

    # Each join shuffles both sides, so adaptive execution can split partitions skewed by a heavily duplicated text.
    first_texts = texts.selectExpr(
        "locator AS first_locator", "content AS first_content"
    )
    pairs = candidates.join(texts, "locator", "left").join(
        first_texts, F.expr("first.locator = first_locator"), "left"
    )
    match_expr = "coalesce(content = first_content, raise_error('a file changed after it was read: ' || first.locator.file))"
    verified_rows = with_exprs(
        pairs, is_copy=match_expr, collision=f"IF({match_expr}, NULL, content)"
    )
    first_seen_rows = with_exprs(
        new_rows.filter("locator = first.locator"),
        is_copy="false",
        collision="string(NULL)",
    )
    columns = [
        "doc_id",
        "locator",
        "code_points",
        "digest",
        "first.doc_id AS first_id",
        "is_copy",
        "collision",
    ]
    return first_seen_rows.selectExpr(*columns).union(
        verified_rows.selectExpr(*columns)
    )


def _fetch_content(locators: DataFrame, documents: Dataset) -> DataFrame:
    """Read the normalised ``content`` at each locator, opening only the referenced files."""
    spark = locators.sparkSession
    locators = stage(locators)
    # Collects one row per file, which is no more than Spark already lists to plan a scan.
    counts_by_file = dict(locators.groupBy("locator.file").count().collect())
    source_df = spark.read.schema(documents.schema).parquet(*documents.paths)
    df = source_df.filter(
        col("_metadata.file_path").isin(list(counts_by_file))
    ).selectExpr(f"{ROW_LOCATOR} AS locator", "text")
    if sum(counts_by_file.values()) <= limit(spark, "broadcastKeys.maxRows"):
        locator_hashes = broadcast(locators.selectExpr("xxhash64(locator) AS wanted"))
        df = df.join(locator_hashes, F.expr("xxhash64(locator) = wanted"), "left_semi")
    else:
        df = df.join(locators, "locator", "left_semi")
    return stage(df.selectExpr("locator", f"{_normalised_text_expr()} AS content"))
