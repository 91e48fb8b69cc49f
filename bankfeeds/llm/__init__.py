"""Corpus operators for language-model training data.

Each module holds one operator over a ``documents``-like DataFrame (an id
column and a text column, any further columns): language identification,
toxicity, exact and near duplicates, repeated passages, source mixing,
byte-level BPE, SentencePiece and token counts, near duplicates of embeddings,
the interactions of quality filters, and the repair of conversations.
``queries`` applies them to the tables of one folder.
"""
