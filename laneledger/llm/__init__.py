"""Operators that turn a large text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Operators that compute metrics return one row
per input row, with only `doc_id` and the computed columns. Filter operators preserve the input
schema. Extra input columns therefore never cause name collisions.
"""

from laneledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
