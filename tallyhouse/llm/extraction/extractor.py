"""Train the block classifier on a sample of pages and apply it to the full dataset."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.extraction import crf
from tallyhouse.llm.extraction.blocks import Page
from tallyhouse.llm.extraction.examples import Example
from tallyhouse.llm.extraction.features import BlockFeatures, extract_block_features
from tallyhouse.llm.workers import Columns, make_text_udf


@dataclass(frozen=True)
class Extractor:
    emission: dict[str, float]
    transition: list

    def predict(self, pages: pa.Array) -> Columns:
        @cache
        def score_block(block: BlockFeatures) -> float:
            return sum(self.emission.get(feature, 0.0) for feature in block.features())

        texts = []
        block_counts = []
        kept_block_counts = []
        for page in map(Page, pages.to_pylist()):
            block_features = extract_block_features(page)
            transition_types = [block.follows_sibling for block in block_features]
            labels = crf.viterbi(
                list(map(score_block, block_features)),
                transition_types,
                self.transition,
            )
            texts.append(
                "\n".join(block.text for block in compress(page.blocks, labels))
            )
            block_counts.append(len(labels))
            kept_block_counts.append(sum(labels))
        return {
            "text": texts,
            "n_blocks": block_counts,
            "n_kept_blocks": kept_block_counts,
        }


def train_extractor(examples: Iterable[Example]) -> Extractor:
    """Train on labelled pages. A block is positive if it matches a line of its page's main text."""
    lengths, block_features, labels = [], [], []
    for html, main_text in examples:
        page, main_lines = Page(html), {
            " ".join(line.split()) for line in main_text.split("\n")
        }
        if page.blocks:
            lengths.append(len(page.blocks))
            block_features += extract_block_features(page)
            labels += [block.text in main_lines for block in page.blocks]

    feature_index: dict[str, int] = {}
    feature_ids_by_block = {
        block: [
            feature_index.setdefault(feature, len(feature_index))
            for feature in block.features()
        ]
        for block in dict.fromkeys(block_features)
    }
    columns = (
        lengths,
        [len(feature_ids_by_block[block]) for block in block_features],
        [
            feature_id
            for block in block_features
            for feature_id in feature_ids_by_block[block]
        ],
        [block.follows_sibling for block in block_features],
        labels,
    )
    weights = crf.fit(
        crf.LabelledSequences(*(np.array(column, int) for column in columns)),
        len(feature_index),
    )
    emission = dict(zip(feature_index, weights["emission"].tolist()))
    return Extractor(emission, weights["transition"].tolist())


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with its main `text`, and add `n_blocks` and `n_kept_blocks`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; `<br>` ends a block. Pages are never truncated. Null HTML, or
    HTML without main text, yields an empty string. A block is dropped if both labels are equally
    probable. Other columns pass through unchanged, including nulls, unless one of the three output
    columns overwrites them. Duplicate rows are preserved, and empty input yields empty output.
    """
    schema = "text string, n_blocks int, n_kept_blocks int"
    extracted = make_text_udf(pages.sparkSession, extractor.predict, schema)(
        html_column
    )
    output_columns = {
        name: extracted[name] for name in ("text", "n_blocks", "n_kept_blocks")
    }
    return pages.withColumns(output_columns).drop(
        *{html_column} - output_columns.keys()
    )
