"""Text and vector operators for preparing training corpora.

Each module holds one operator with a general interface over DataFrames;
:mod:`barcast.llm.jobs` applies them to the ``documents``, ``embeddings`` and
``pages`` tables of a folder.
"""
