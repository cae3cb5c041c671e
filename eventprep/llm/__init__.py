"""Operators that prepare a text corpus for training language models.

Each module holds one operator; :mod:`eventprep.llm.jobs` applies them to a
folder of corpus tables.
"""
