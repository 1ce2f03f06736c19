"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these rules:

* Null text is treated as empty, and text is never truncated.
* IDs may be null or duplicated. Each row is treated as a separate document with its own result.
* Empty input produces an empty result with the same output schema.
* Extra columns are never read, regardless of their names. Reports omit them; operators that
  filter or transform documents pass them through unchanged.
"""

from cotaste.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
