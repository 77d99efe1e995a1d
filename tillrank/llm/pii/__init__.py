"""Detect and redact personally identifiable information (PII).

``rules`` matches and validates strict formats. ``candidates`` generates a broader set of overlapping spans and
extracts their features, ``boosting`` trains a classifier on them, and ``detection`` runs the pipeline on a corpus.
``examples`` generates synthetic training data for unlabelled corpora.
"""
