"""Operators for preparing language-model training data: quality scoring, deduplication,
secret scanning, tokenisation, packing and nearest-neighbour search over large corpora."""
