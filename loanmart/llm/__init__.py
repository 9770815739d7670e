"""Preparation of text corpora for training language models.

Each module holds one operator over plain DataFrames; :mod:`loanmart.llm.queries`
applies them to the tables of a corpus folder.
"""
