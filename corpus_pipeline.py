"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Token files are
written to the new directory configured by ``roomlake.tokens.dir``. If that is unset, they are
kept in the shared working directory until the application ends.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from roomlake.llm import recipe
from roomlake.llm.decontamination import decontaminate
from roomlake.llm.frames import stored
from roomlake.llm.mixing import sample_mixture, count_word_tokens
from roomlake.llm.quality import filter_by_quality_score, train_quality_model
from roomlake.llm.queries import write_and_digest_tokens
from roomlake.llm.weighted_minhash import drop_near_duplicates
from roomlake.session import build_session

TOKENS_DIR_CONFIG_KEY = "roomlake.tokens.dir"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents that it rejects."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, recipe.read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the data mixture. A document appears once per epoch in which it is sampled."""
    mixed_df = sample_mixture(
        docs, [recipe.domain(), "lang", "source"], count_word_tokens(), recipe.MIXTURE
    )
    return mixed_df.select("document.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position, length and checksum."""
    return write_and_digest_tokens(docs, spark.conf.get(TOKENS_DIR_CONFIG_KEY, None))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into token files.")
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--tokens", required=True, help="a new folder for the token files"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args()
    spark = build_session(args.master, {TOKENS_DIR_CONFIG_KEY: args.tokens})
    run(spark, args.data).selectExpr(
        "count(*) documents", "sum(n_tokens) tokens"
    ).show()


if __name__ == "__main__":
    main()
