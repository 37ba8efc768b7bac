"""Preparation of training text and vectors: language ID, deduplication, quality rules,
sanitisation, mixing, tokenisation and archive audits.

Each module holds one operator with its own interface; ``queries`` applies them to a
folder of tables, one function ``job(spark, folder)`` each. Nothing else in the library
imports this package.
"""
