"""Corpus preprocessing for language model training: filtering, deduplication and packing.

The operators expect an integer `doc_id` column and a `text` column. They process the full text,
treat null text as empty and ignore all other columns. No other part of the library imports this
package.
"""

from pyspark import cloudpickle

import reelyard

# Pickle task code by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(reelyard)
