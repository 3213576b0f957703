"""Operators that prepare text corpora for language-model training, and the named jobs that apply them."""
