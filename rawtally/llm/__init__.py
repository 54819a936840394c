"""Preparing text corpora for training language models.

Near-duplicate, passage and line removal, language identification, toxicity
and quality scoring, source mixing, language-model scoring, quality rules
and benchmark decontamination, each over whole `documents` tables.
"""
