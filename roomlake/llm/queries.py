"""Queries that run each corpus operator on its full input table with the ``recipe`` settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlake.llm import recipe
from roomlake.llm.cap_filters import find_near_duplicate_vectors
from roomlake.llm.context_tree import score_with_context_tree
from roomlake.llm.decontamination import find_leaks
from roomlake.llm.frames import fingerprint, stored, sanitize_text, create_scratch_dir
from roomlake.llm.licences import classify_document_licences, train_licence_model
from roomlake.llm.mixing import sample_mixture, count_word_tokens
from roomlake.llm.quality import train_quality_model
from roomlake.llm.recipe import read_table
from roomlake.llm.secrets import BASE_SECRET_RULES, scan_secrets
from roomlake.llm.token_files import read_tokens, write_tokens
from roomlake.llm.unigram import score_with_unigrams
from roomlake.llm.warc import read_archives, write_archives
from roomlake.llm.weighted_minhash import cluster_near_duplicates
from roomlake.operators.joins import lookup_join


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.domain().alias("domain"),
        "lang",
        "source",
        count_word_tokens().alias("n_tokens"),
    )
    sampled = sample_mixture(
        stored(docs), ["domain", "lang", "source"], F.col("n_tokens"), recipe.MIXTURE
    )
    return sampled.select("document.*", "epoch", F.col("quota").alias("leaf_quota"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under context-tree weighting and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        recipe.is_language_model_holdout().alias("held_out"),
        fingerprint(sanitize_text()).alias("content"),
    )
    is_train = ~F.col("held_out")
    scores = score_with_context_tree(
        docs, is_train, keep=["doc_id", "held_out", "content"]
    )
    baseline = score_with_unigrams(docs, is_train, keep=["content"]).dropDuplicates(
        ["content"]
    )
    return lookup_join(scores, baseline, ["content"]).select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_bytes", "bits_per_byte"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "document.doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS long) AS n_items",
        "array_min(leaks.distance) AS least_distance",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label and its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def text_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    output_dir = (create_scratch_dir(spark) / "archives").uri
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely licence family and all of its confirmed families."""
    docs = read_table(spark, data_dir, "documents")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return classify_document_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        "family",
        "probability",
        F.array_join(F.array_sort(F.array_distinct(confirmed.family)), ",").alias(
            "families"
        ),
        F.size("notices").alias("n_predicted"),
        F.size(confirmed).alias("n_confirmed"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's probability of high quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, recipe.read_training_labels(spark, data_dir))
    held_out = recipe.is_classifier_holdout().alias("held_out")
    scores = docs.select("doc_id", held_out, model.score(spark).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern matches, plus a 'live' span for each single-owner secret.

    Each document is treated as a repository, with its source as the owner.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_names = [rule.name for rule in BASE_SECRET_RULES]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def build_span(start: Column, rank: Column, kind: Column, end: Column) -> Column:
        label = F.concat_ws(":", kind, start, end)
        return F.struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    base_spans = F.transform(
        filter_findings("kind", *rule_names),
        lambda f: build_span(f.start, f.rank, f.kind, f.end),
    )
    live_spans = F.transform(
        filter_findings("verdict", "live"),
        lambda f: build_span(
            f.value_start, F.lit(len(rule_names)), F.lit("live"), f.end
        ),
    )
    span_labels = F.array_distinct(F.sort_array(F.concat(base_spans, live_spans)).label)
    return scan_secrets(docs, owner=F.col("source"), repository=F.col("doc_id")).select(
        "doc_id",
        *[
            F.size(filter_findings("kind", name)).cast("long").alias(f"n_{name}")
            for name in rule_names
        ],
        F.sha2(F.array_join(base_spans.label, ","), 256).alias("base_sha256"),
        F.array_join(span_labels, ",").alias("spans"),
        *[
            F.size(F.array_distinct(filter_findings("verdict", name).value_hash)).alias(
                f"n_{name}_values"
            )
            for name in ("live", "shared", "example")
        ],
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back to compute per-document digests."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def write_and_digest_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files and return the offset, length and checksum of each document's token ids."""
    output_dir = output_dir or (create_scratch_dir(docs.sparkSession) / "tokens").uri
    write_tokens(docs, output_dir, recipe.tokenizer_path(), recipe.END_ID)
    return read_tokens(docs.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
