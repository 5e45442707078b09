"""End-to-end tests for the corpus pipeline. All addresses in the documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partledger.llm.tasks import store
from tests.llm.support import make_documents, generate_prose, table, words
from tests.support.tables import values

BENCHMARK_ITEM = generate_prose(900, 25)
CLEAN_ROWS = [(seed, generate_prose(seed, 60 + seed)) for seed in range(60)]
LOW_QUALITY_ROWS = [
    (seed, "!! ".join(words(seed, seed)).upper()) for seed in range(60, 80)
]
DUPLICATE_ROWS = [(80, CLEAN_ROWS[0][1]), (81, CLEAN_ROWS[1][1].lower()), CLEAN_ROWS[2]]
CONTAMINATED_ROWS = [(82, f"{generate_prose(82)} {BENCHMARK_ITEM}")]
PII_ROWS = [
    (83, f"{generate_prose(83)} Write to kim@example.org soon."),
    (None, generate_prose(84)),
]


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def ids(rows):
    return sorted((row[:1] for row in rows), key=lambda row: (row[0] is not None, row))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + PII_ROWS,
        labels,
        [(1, BENCHMARK_ITEM)],
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    raw_df, filtered_df, deduplicated_df, decontaminated_df, redacted_df, packed_df = (
        results
    )

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (filtered_df, deduplicated_df, decontaminated_df, redacted_df)
    )
    assert values(filtered_df, "doc_id") == ids(
        CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS + PII_ROWS
    )
    assert values(deduplicated_df, "doc_id") == ids(
        CLEAN_ROWS + CONTAMINATED_ROWS + PII_ROWS
    )
    assert (
        values(decontaminated_df, "doc_id")
        == values(redacted_df, "doc_id")
        == values(packed_df, "doc_id")
        == ids(CLEAN_ROWS + PII_ROWS)
    )
    expected_text = f"{generate_prose(83)} Write to [EMAIL] soon."
    assert values(
        redacted_df.exceptAll(decontaminated_df), "doc_id", "text", "n_chars"
    ) == [(83, expected_text, len(expected_text))]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [(1, None), (2, ""), (None, None), (3, generate_prose(3, 50_000))],
            [(1,), (3,)],
        ),
    ],
    ids=["no rows", "odd rows"],
)
def test_pipeline_runs_with_empty_labels_and_benchmark(spark, tmp_path, rows, kept):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert values(packed_df.select("doc_id").distinct()) == kept
