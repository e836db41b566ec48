"""Operators that prepare text and vector corpora for language-model training:
secret scans, deduplication, fingerprints, quality scores, source mixing and
tokenization. Nothing outside this package imports it."""
