"""Main-text extraction: a linear-chain conditional random field labels each page's leaf blocks."""

from tallyhouse.llm.extraction.examples import given_examples, self_labelled_examples
from tallyhouse.llm.extraction.extractor import (
    Extractor,
    extract_main_text,
    train_extractor,
)

__all__ = [
    "Extractor",
    "extract_main_text",
    "given_examples",
    "self_labelled_examples",
    "train_extractor",
]
