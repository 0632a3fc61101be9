"""Text corpus preprocessing for language model training.

| module | purpose |
|---|---|
| ``quality`` | scores document quality with gradient-boosted trees over text statistics |
| ``toxicity`` | scores documents with sparse logistic regression |
| ``licenses`` | detects license notices by template alignment |
| ``simhash`` | clusters near-duplicates |
| ``repeats`` | removes spans that also occur in an earlier document |
| ``sketches`` | fingerprints documents and estimates their overlap |
| ``chat`` | deduplicates logged conversation snapshots and renders them |
| ``mixing`` | samples documents to match target source weights |
| ``packing`` | packs the token stream into fixed-length sequences |
| ``token_files`` | stores token ids in random-access files |

``queries`` applies each module to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

from faresight import errors

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
