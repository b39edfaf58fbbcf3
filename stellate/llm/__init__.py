"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or pages;
:mod:`stellate.llm.jobs` applies them to the tables of a data folder.
"""
