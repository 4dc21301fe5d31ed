"""Operators for preparing text, vector and web corpora for training language models.

Each module holds one operator over DataFrames and a job over a folder of tables:

- ``languages``      language identification with per-language byte context trees
- ``exact_copies``   exact de-duplication by content hash and text
- ``near_copies``    near-duplicate components from similarity-preserving fingerprints
- ``shards``         shards of near-equal bytes by histogram sort
- ``archives``       WARC writing and a reader that recovers damaged archives
- ``neighbours``     nearest vectors through a hierarchical k-means tree
- ``licences``       licence texts found in documents
- ``token_counts``   token counts from distinct pre-tokens
- ``byte_pairs``     byte-level BPE encoding and decoding by tree reduction
- ``packing``        token sequences of fixed capacity with little padding
- ``quality_rules``  rules for bad texts, learned from labelled ones
- ``conversations``  the cheapest repair of conversations' structure
- ``divergence``     how the sources of a language differ in their words

Python functions that run on executors are imported there by name, so the
package must be importable on the executors (``--py-files`` or an installed wheel).
"""
