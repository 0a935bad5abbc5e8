"""Jobs that run each operator on a full table with production parameters.

Each job takes a SparkSession and a directory of Parquet tables, and returns row-level results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    struct,
    transform,
)

from skyledger.llm import pieces, toxicity
from skyledger.llm.corpus import read_table
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.mixing import MixConfig, compute_sample_counts, cyclic_weights
from skyledger.llm.secret_scan import find_secrets
from skyledger.llm.sharding import assign_shards
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.top_k import top_k_inner_products, quantize
from skyledger.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
PASSAGE_WORDS = 35
MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), budget=1.0, max_repeats=3)
URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 16
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document so they can be redacted and revoked.

    ``spans`` lists all findings as kind:start:end. ``base_sha256`` hashes the unconfirmed ones.
    """
    findings_df = find_secrets(read_table(spark, data_dir, "documents"))

    def count_findings(kind: str) -> Column:
        matching = F.filter("findings", lambda finding: finding.kind == kind)
        return F.size(matching).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    unconfirmed = F.filter("findings", lambda finding: ~finding.confirmed)
    return findings_df.select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(unconfirmed), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        (F.size("findings") - F.size(unconfirmed)).cast("long").alias("n_confirmed"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = col("content_sha256").alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def encode_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return pieces.encode(
        read_table(spark, data_dir, "documents"), pieces.load_model(model)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vector = quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries_df = vectors_df.where(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries_df, vectors_df, NUM_NEIGHBOURS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    counts_df = compute_sample_counts(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    )
    sampled = (col("copies") * col("size")).alias("taken")
    return counts_df.select(
        "doc_id", "size", "source_size", "target", sampled, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to rules mined from the verdicts."""
    verdicts_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    mined_rule = array_join("mined_rule", " ").alias("mined_rule")
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out a quarter of the labels for evaluation."""
    labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train(
        read_table(spark, data_dir, "documents"), labels_df, TOXICITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents. ``predicted`` uses the default threshold, ``rejected`` one per language."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score(docs_df, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, keeping identical texts together.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard requires a full
    reshard.
    """
    utf8 = coalesce("text", lit("")).cast("binary")
    size = (octet_length(utf8).cast("long") + 1).alias("size")
    details = struct(size, crc32(utf8).alias("text_crc32"))
    shards_df = assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, details=details
    )
    metric = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards_df.select("doc_id", "details.*", metric, "shard", "slot", grown_shard)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    clusters_df = find_near_duplicates(docs_df, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return clusters_df.select("doc_id", fingerprint_hex, "component_id")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


ALL_JOBS = [
    scan_for_secrets,
    exact_copies,
    encode_documents,
    nearest_vectors,
    repeated_passages,
    source_mix,
    url_verdicts,
    toxicity_scores,
    document_shards,
    near_copies,
]
