"""Operators that prepare text for training language models.

A document table has an integer ``doc_id`` and a ``text`` column. Operators that add a column
overwrite any column of the same name and preserve the rest. Other operators read only the columns
they specify.
"""

from barolake.session import register_module_by_value

register_module_by_value(__name__)
