"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `toxicity`, `quality` | Tag toxic words and low-quality lines with conditional random fields |
| `exact_duplicates` | Detects exact duplicates in a stream, using disk-backed state |
| `near_duplicates` | Clusters near-duplicate texts by min-max hashing |
| `fingerprints` | Computes a 128-byte sketch of each text by one-permutation hashing |
| `mixing` | Allocates blocks of words to sources by weight |
| `sharding` | Assigns rows to balanced shards by consistent hashing |
| `token_counts`, `unigram` | Count tokens, and encode and decode SentencePiece ids |
| `postings`, `decontamination` | Build a positional index and search it for benchmark passages |
| `conversations`, `alignment` | Repair the role order of conversations at minimum edit cost |
| `merkle` | Computes a table's Merkle root, with an inclusion proof for every row |
| `warc` | Reads and writes web archives |

A document table has `doc_id` and `text` columns. All operators handle edge cases consistently: null
text is treated as empty, duplicate rows and ids count as separate documents, null ids sort last,
and empty input produces empty output. Other columns pass through, unless an output column of the
same name overwrites them. Operators that run Python UDFs lower the session's Arrow batch size
limit; see `arrays.limit_arrow_batch_size`.

No operator truncates or rejects long texts. Each text is processed whole in one task, so task
memory scales with the longest text: allow up to 1 GB of off-heap memory for a 20 MB text. Only
`token_counts` processes a text in chunks.
"""

from pyspark import cloudpickle

import docferry

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(docferry)
