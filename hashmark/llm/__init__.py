"""Text preprocessing for language model training: filtering, scoring, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage.
"""

from hashmark.session import register_module_by_value

register_module_by_value(__name__)
