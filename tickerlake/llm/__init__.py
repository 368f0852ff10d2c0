"""Operators that prepare text, vectors and web captures for language-model training."""
