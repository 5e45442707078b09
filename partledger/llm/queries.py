"""Run each operator on its full input table in a data directory, summarising large outputs as counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.llm import (
    chat,
    decontamination,
    likelihood,
    near_duplicates,
    packing,
    quality,
    search,
    tokens,
)
from partledger.llm.pages.extraction import extract_main_text, fit_labeller
from partledger.llm.pii.patterns import BASE_KINDS
from partledger.llm.pii.redaction import detect_pii
from partledger.llm.repeated_passages import remove_repeated_passages
from partledger.llm.tables import (
    default_tokenizer_file,
    is_held_out,
    read_repartitioned,
    read_table,
    read_training_labels,
)

QUERY_STRIDE = 100


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with per-kind counts and a hash of the base (strict pattern) spans."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(read_repartitioned(spark, data_dir, "documents"))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, adverts and comments."""
    labeller = fit_labeller(read_table(spark, data_dir, "pages"))
    extracted_df = extract_main_text(
        read_repartitioned(spark, data_dir, "pages"), labeller
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from a benchmark item, and identify the matching item."""
    docs = read_repartitioned(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates.cluster_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a fifth of the labels for evaluation."""
    docs = read_repartitioned(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= quality.KEEP_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = QUERY_STRIDE
) -> DataFrame:
    """Search all vectors for the top 10 by inner product, for each vector whose id is divisible by ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.search_top_k(
        search.build_index(vectors), vectors.filter(F.col("vec_id") % query_stride == 0)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the tokens of all documents into as few training sequences as possible, with a checksum per piece."""
    pieces = tokens.tokenize_into_pieces(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    return packing.pack_pieces(tokens.with_checksums(pieces))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with all earlier turns as context."""
    return chat.build_sft_examples(read_table(spark, data_dir, "conversations"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier passage in the corpus, and hash the remainder."""
    return remove_repeated_passages(
        read_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each one by pseudo-likelihood."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return likelihood.score_likelihood(docs, likelihood.fit_language_model(docs))
