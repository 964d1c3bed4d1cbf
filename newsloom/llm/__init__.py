"""Operators that prepare large text corpora for training language models.

Each module holds one operator and the jobs that apply it to the ``documents``,
``pages`` and ``benchmark`` tables. ``bytewords`` and ``frames`` hold what they
share: word arithmetic on UTF-8 buffers, and DataFrame plumbing.
"""
