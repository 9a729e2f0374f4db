"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator over a Spark DataFrame; ``queries`` applies them to
the tables of a folder.  ``text_arrays``, ``array_files`` and ``components`` hold
what several of them share.
"""
