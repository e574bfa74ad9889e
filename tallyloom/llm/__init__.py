"""Text corpus preparation for language model training.

The operators share these conventions:

* They take a DataFrame and its column names. Unless documented otherwise, they return each input row once, with all
  its columns followed by the result columns. A result column replaces an input column of the same name.
* NULL text is treated as an empty string. Ids are integers and may be NULL or duplicated; each row is still one
  document.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
* Empty input produces empty output, and texts are never truncated, whatever their length.
"""
