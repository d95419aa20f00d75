"""Preparing text for training language models: licence and language
detection, toxicity scores, removal of repeated lines, near copies and leaked
benchmark passages, URL filtering, vector search, language-model scores and
sequence packing."""
