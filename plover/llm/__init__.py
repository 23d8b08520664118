"""Preparing text corpora for language-model training.

Filters (quality, language, licences, boilerplate), deduplication, chat
formatting, tokenizing, sequence packing and vector search.  Each module holds
one operator; :mod:`plover.llm.queries` applies them to a folder of tables.

Functions that run inside Spark tasks are shipped with their code, so
executors need NumPy, pandas and the tokenizer libraries but not this package.
"""

from plover.functions.worker import ship_by_value

ship_by_value(__name__)
