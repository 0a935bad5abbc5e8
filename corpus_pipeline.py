"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the
last return input rows with every column unchanged. Null and empty texts, null and duplicate ids,
ties and empty tables are handled as in the underlying ``skyledger.llm`` operators.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import exact_dedup, jobs, mixing, pieces, simhash, toxicity
from skyledger.llm.corpus import read_table
from skyledger.storage.folders import discard, short_lived_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of SimHash near-duplicates."""
    return simhash.drop_near_copies(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word share. Repeated rows keep their id."""
    return mixing.mix_sources(docs, jobs.MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``."""
    return pieces.encode(docs, pieces.load_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared folder, so losing an executor only
    recomputes part of one stage. A checkpoint is deleted once the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_scratch() as checkpoint:
            result = checkpoint(stage(spark, docs, sf_dir))
        discard(docs)
        docs = result
    return docs
