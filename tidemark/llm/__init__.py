"""Operators that prepare text corpora for training language models.

Functions that run on executors are shipped with the job, so executors need no installed copy of this package.
"""

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)
