"""Corpus table readers and settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.llm.mixing import WILDCARD, Mixture

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# Sources for each curated domain. All other sources map to 'web'.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2"),
    "books": ("src3", "src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10", "src11"),
}

# Keep the corpus's total token count, upsampling curated domains and lower-resource languages.
MIXTURE = Mixture(
    weights={
        ("web",): 45,
        ("books",): 20,
        ("news",): 20,
        ("wiki",): 15,
        (WILDCARD, "en"): 3,
    },
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def domain() -> Column:
    source = F.col("source")
    cases = [
        F.when(source.isin(*sources), name) for name, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def is_language_model_holdout() -> Column:
    return _in_fold(2, folds=7)


def is_classifier_holdout() -> Column:
    return _in_fold(1, folds=3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_classifier_holdout())


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
