"""lexiflow: supervised text classification and corpus profiling as Spark jobs.

The package works on DataFrames of documents.  It decodes delivered corpus
files, cleans and tokenizes text, builds n-gram and TF-IDF features, ranks
keywords by chi-squared, trains and applies linear support vector classifiers,
selects among them by nested stratified cross-validation, reports their
quality, and profiles documents for readability, part of speech and lexical
richness.  Every step is a lazy DataFrame transformation, so Catalyst plans
and Spark distributes the whole chain.
"""

from lexiflow.session import checkpoint_root, new_scratch_dir, read_table

__all__ = ["checkpoint_root", "new_scratch_dir", "read_table"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's pandas UDF code to Python workers by value, so executors
# need no installed copy of lexiflow.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
