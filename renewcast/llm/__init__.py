"""Text preprocessing operators for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, null IDs sort last, and empty input produces empty
output. Extra columns pass through unless overwritten by an output column of the same name.

Nothing else in the library imports this package.
"""

from renewcast.operators.matrices import pickle_module_by_value

pickle_module_by_value(__name__)
