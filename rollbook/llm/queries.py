"""Each corpus operator with its production parameters, applied to the tables in one folder.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``conversations``, each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from rollbook.functions.sql import named_exprs
from rollbook.llm.chat import render_chats, rotate_perspectives
from rollbook.llm.exact_duplicates import select_canonical_rows, deduplicate_stream
from rollbook.llm.language_model import score_documents
from rollbook.llm.mixing import cyclic_weights, plan_mixture
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import co_train
from rollbook.llm.repeated_lines import remove_repeated_runs
from rollbook.llm.search import top_k
from rollbook.llm.sharding import assign_shards


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by inner product, after quantising to steps of 1/256."""
    # A component that is not finite, or too large for a long, becomes null, which excludes its vector.
    quantized_expr = "transform(embedding, x -> IF(abs(double(x)) < pow(2, 55), floor(256 * double(x)), NULL))"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "bigint(vec_id) AS vec_id", f"{quantized_expr} AS embedding"
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into 40 shards of equal row counts, and return each one's position, size and checksum."""
    sharded = assign_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), shards=40
    )
    text_stats = named_exprs(
        size="coalesce(octet_length(text), 0) + 16L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    return sharded.select(
        "doc_id",
        *text_stats,
        *named_exprs(law="'rows'"),
        "shard",
        "slot",
        *named_exprs(grown_shard="int(NULL)"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, with at most three epochs per source."""
    documents = read_table(spark, folder, "documents")
    mixture = plan_mixture(documents, cyclic_weights(documents))
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a weighted similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's combined and per-view probability of good quality, and whether to keep it."""
    documents = read_table(spark, folder, "documents")
    scored = co_train(documents, read_table(spark, folder, "labels")).score(documents)
    return scored.selectExpr(
        "doc_id", "score", "score >= 0.5 AS keep", "content_score", "page_score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents")).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on six-sevenths of the documents."""
    held_out = expr("crc32(string(doc_id)) % 7 = 2")
    return score_documents(read_table(spark, folder, "documents"), held_out).scores


def texts_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the runs of at least three lines, or 50 words, that occur earlier in the corpus."""
    return remove_repeated_runs(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "removed_lines"
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group of exact duplicates, up to whitespace, and which document of the group is kept."""
    dedup_results = select_canonical_rows(
        deduplicate_stream(spark, f"{folder}/documents.parquet")
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective, masked for training."""
    return render_chats(rotate_perspectives(read_table(spark, folder, "conversations")))
