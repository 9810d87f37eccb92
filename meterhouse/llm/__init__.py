"""Text corpus preprocessing for language model training.

Most operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, null text is treated as empty, each input row produces one output row,
and results are added as columns. Other columns pass through unless a result has the same name.

* Reading and writing: ``warc``.
* Filtering: ``urls``, ``language``, ``quality``, ``repetition``, ``decontamination``.
* Deduplication: ``jaccard``, ``fingerprints``, ``substrings``.
* Tokens: ``token_counts``, ``packing``.
* Mining: ``negatives``, ``spelling``.

Nothing else in the library depends on this package.
"""
