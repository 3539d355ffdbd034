"""Operators that prepare a text corpus for training language models.

Ingestion: ``web_archives`` and ``html_text``. Filtering: ``quality``, ``toxicity`` and ``language_model``.
Similarity search: ``jaccard``, ``order_minhash`` and ``bit_sliced``. Auditing: ``divergence``.
Dataset construction: ``mixing`` and ``fill_in_middle``. Tokenization: ``byte_bpe`` and ``token_counts``.
``queries`` applies these operators to a directory of tables.

Nothing else in the library imports this package.
"""
