"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (or conversations) and returns a
DataFrame; nothing is ever gathered on Spark's driver beyond counts, bounded
tables of rule votes and bounded training samples.
"""
