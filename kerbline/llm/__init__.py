"""Text preparation for language-model training: extraction, filtering, deduplication and mixing.

Operators take documents with a `text` column, plus `doc_id` where they need an identifier. Unless
documented otherwise, they return every input row with columns added. Existing columns with the
same names are overwritten, and all others pass through. Null text is treated as an empty string.
"""
