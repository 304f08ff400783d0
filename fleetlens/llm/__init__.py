"""Preparation of text corpora for model training on Spark.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables of a data folder.
"""
