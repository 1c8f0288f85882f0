"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing else in ``ledgerlens`` depends on this subpackage.
"""
