"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator, a ``DataFrame -> DataFrame`` function over a
table with ``doc_id`` and ``text`` (or ``vec_id``, ``embedding``, ``label``),
and the named query that applies it to a whole table:

- ``repeats``         removes passages that occur earlier in the corpus
- ``simhash``         groups near-copies by SimHash distance
- ``licenses``        finds licence texts and phrases
- ``neighbours``      links embeddings that nearly coincide
- ``contamination``   finds passages of benchmark items
- ``token_counts``    counts unigram-model tokens without building them
- ``packing``         packs token sequences into fixed-length training rows
- ``quality``         scores text quality with a trained classifier
- ``token_files``     stores token ids in compressed, searchable shards
- ``credentials``     finds leaked credentials
- ``languages``       names the languages of a text and their shares
- ``hard_negatives``  finds rows of another label that score close to an anchor's best
- ``search``          ranks documents for queries
- ``words``, ``graph``, ``tables``  shared helpers

Documents are read whole.  Only ``doc_id`` and ``text`` are read from a
table, so other columns may have any name.  A null text counts as empty.
"""
