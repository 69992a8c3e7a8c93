"""Operators that prepare text corpora for training language models.

Nothing else in Wardlens imports this package. `queries` exposes each operator as a standalone job.
"""

from wardlens.session import pickle_module_by_value

pickle_module_by_value(__name__)
