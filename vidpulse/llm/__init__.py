"""Operators that prepare text, pages, vectors and conversations for language-model training."""
