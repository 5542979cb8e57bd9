"""Corpus operators for language-model training data.

Each module holds one operator over a table of texts (or vectors, or chat
turns) and works on any DataFrame: the columns it reads are arguments. Null
texts count as empty, repeated rows and repeated ids are allowed, and columns
an operator adds replace input columns of the same name.

    secrets      find and redact credentials, narrowed by a trigram index
    copies       exact copies by composable polynomial fingerprints
    repeats      byte passages that occur more than once, by a Burrows-Wheeler index
    near_copies  near copies by SimHash with pivot distance tables
    byte_pairs   byte-level BPE encoding and decoding
    guessed_tokens  BPE encoding by longest matches that are checked, then merged where needed
    packing      length buckets of least padding and token-budget batches
    chat         chat template and one training example per assistant turn
    neighbours   nearest vectors by shifted space-filling curves
    vector_codes compress vectors to a byte per part, exactly in integers
    prefix_trie  which openings conversations share, by tree contraction
    lines        fuzzy line dedup by MinHash
    language     language identification by bitmask n-gram filters
    components   connected components of a link table
    queries      the operators applied to whole tables, with digests
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors
# need this package's requirements but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
