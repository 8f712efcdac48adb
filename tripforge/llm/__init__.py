"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator with its own general interface and, at its end,
the query that applies it to the stored tables:

* ``mixing``          - mix sources to target weights,
* ``ngram_join``      - join documents whose word n-gram sets are similar,
* ``impact_search``   - exact top-k search over an impact-ordered index,
* ``sharding``        - range-partition records into even shards,
* ``block_search``    - nearest neighbours by int8 product tiles,
* ``chunk_dedup``     - remove repeated passages by content-defined chunks,
* ``language_model``  - keep documents that a Kneser-Ney model finds likely,
* ``suffix_dedup``    - remove repeated byte windows exactly,
* ``segmentation``    - sampled SentencePiece encodings and their decoding,
* ``pii``             - find personal data, also by learned contexts,
* ``term_ranking``    - rank whole texts for search items by exact matrix products,
* ``string_kernel``   - tell the language of texts,
* ``bitplane_clusters`` - cluster vectors around centroids by popcounts.

``text_bytes`` and ``components`` are shared helpers.
"""
