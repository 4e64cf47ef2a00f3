"""Preparation of text corpora for training language models.

Each module holds one operator over tables of documents or web pages and the
job that applies it to the tables of a data folder.
"""
