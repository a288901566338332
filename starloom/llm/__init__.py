"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a source folder, and ``corpus_pipeline`` at the
top of the repository chains five of them. Nothing else in the library
imports this package.
"""
