"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of texts, links or pages;
``jobs`` applies them to the tables of a data folder.
"""
