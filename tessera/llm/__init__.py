"""Operators for preparing large text corpora for language-model training.

One module per operator; each holds the operator with its general interface and the thin
report that applies it to the stored tables. Nothing outside this package imports it.
"""
