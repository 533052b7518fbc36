"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents: removal of repeated lines,
benchmark decontamination, near-duplicate search, source mixing, toxicity, replacement
of personal data, token counts, quality rules, language-model scores and archive audits.
``queries`` applies them to the tables of a data folder.
"""
