"""Preparation of text corpora for training language models.

Each module holds one operator on a DataFrame of documents and the job that
applies it to a folder's tables. Operators read only the columns they are told
to read, so further columns of any name do no harm.
"""
