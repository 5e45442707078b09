"""Train the block labeller on a bounded sample of pages and apply it to all pages on the executors."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from partledger.llm.documents import collect_deterministic_sample
from partledger.llm.pages.blocks import parse_blocks
from partledger.llm.pages.encoding import EncodedPages
from partledger.llm.pages.examples import labels_from_markup, generate_synthetic_page
from partledger.llm.pages.labeller import BlockLabeller
from partledger.llm.tasks import make_text_udf

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 1 << 18
SYNTHETIC_PAGES = 1000
TRAINING_STEPS = 300

_BLOCKS_PER_EXAMPLE = 80


def fit_labeller(
    pages_df: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    synthetic_pages: int = SYNTHETIC_PAGES,
    steps: int = TRAINING_STEPS,
) -> BlockLabeller:
    """Train on up to ``sample_pages`` values of the ``html`` column, each no larger than ``sample_page_bytes``.

    Sampled pages with semantic article markup are used directly as training examples, with long pages split into
    chunks. The sampled text also fills ``synthetic_pages`` generated layouts, so training still works if the table
    has no such markup or is empty.
    """
    sample = collect_deterministic_sample(
        pages_df.select("html").filter(f"octet_length(html) <= {sample_page_bytes}"),
        sample_pages,
    )
    examples, lines = [], []
    for (html,) in sample:
        blocks = parse_blocks(html)
        labels = labels_from_markup(blocks)
        lines += [block.text for block in blocks if not block.linked_chars]
        for start in range(0, len(blocks) if any(labels) else 0, _BLOCKS_PER_EXAMPLE):
            examples.append(
                (
                    blocks[start : start + _BLOCKS_PER_EXAMPLE],
                    labels[start : start + _BLOCKS_PER_EXAMPLE],
                )
            )
    examples += [
        generate_synthetic_page(lines, seed) for seed in range(synthetic_pages)
    ]
    blocks, labels = zip(*examples)
    return BlockLabeller.fit(EncodedPages.of(blocks), np.concatenate(labels), steps)


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with all main-content blocks of ``html`` in document order, separated by blank lines.

    HTML entities are decoded and whitespace is collapsed. Null pages, empty pages and pages without main content
    produce an empty string. Blocks with a probability of exactly 0.5 are excluded, and identical pages produce
    identical text. All rows and columns are preserved, except that an existing ``text`` column is overwritten.
    """
    extract_udf = make_text_udf(
        pages_df.sparkSession, partial(main_texts, labeller=labeller), "string"
    )
    return pages_df.withColumn("text", extract_udf("html"))


def main_texts(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    """Return the main text of each page."""
    pages = [parse_blocks(html) for html in htmls]
    predictions = iter(labeller.is_main(EncodedPages.of(pages)).tolist())
    return [
        "\n\n".join([block.text for block in blocks if next(predictions)])
        for blocks in pages
    ]
