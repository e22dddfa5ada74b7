"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

* ``exact_dedup``    equal texts, found with a two-pass Bloom filter
* ``simhash``        near-equal texts, linked by SimHash fingerprints
* ``quality_rules``  a ledger of rule failures with versioned policies
* ``language_id``    language by compression against per-language dictionaries
* ``toxicity``       calibrated toxicity scores
* ``url_filter``     allow and block verdicts for URLs
* ``secret_scan``    credentials, told apart by who else holds them
* ``mixing``         balanced sampling of sources to target weights
* ``packing``        token sequences of a fixed length with little padding
* ``tool_calls``     tool calls linked to their results, ordered and validated
* ``chat_repair``    cheapest edits that make broken conversations sound
* ``lexical_search`` best documents for each query, by weighted terms
* ``token_counts``   tokens of each text, without making them

``jobs`` applies them to a folder of tables.
"""
