"""Text corpus preprocessing for language-model training: filtering, near-duplicate detection, tokenisation and packing.

Operators read documents from the ``doc_id`` and ``text`` columns and ignore all other columns, regardless of name.
Invalid UTF-8 bytes are decoded as U+FFFD, as with Python's ``errors="replace"``; filters pass the original text
through unchanged.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle task code and the shared helpers it references by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillhouse)
