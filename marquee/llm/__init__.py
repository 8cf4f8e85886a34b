"""Operators that prepare a text corpus for language model training.

A documents table has `doc_id` and `text` columns; some operators also require `lang` or `source`. Unless documented
otherwise, an operator returns every input row with its output columns added. Input columns pass through unchanged,
except that a column with the same name as an output column is overwritten. Null text is treated as empty, invalid
UTF-8 bytes are treated as U+FFFD, text is never truncated, and empty input produces empty output. A *word* is a
maximal sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
