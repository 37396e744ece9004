"""Text preprocessing for LLM training. Nothing else in the library depends on this package.

=====================  =====================================================================
``url_filter``         URL allowlists and blocklists, using a trie with longest-match lookup
``site_templates``     main text extraction from web pages, removing site-wide boilerplate
``quality``            quality rule failure tracking, with versioned policies and ablations
``simhash``            near-duplicate detection, using multi-index hashing of fingerprints
``repeats``            repeated passages, via a column-wise Burrows-Wheeler construction
``likelihood``         text likelihood, marginalized over all subword segmentations
``neighbours``         nearest-neighbour vector search, using learned partitions
``mixing``             sampling to target proportions of sources, languages and topics
``packing``            fixed-length token sequence packing, using bounded-space best fit
``sharding``           equal-sized shards, stratified by source
=====================  =====================================================================

``queries`` runs each module against a directory of tables. IDs are integers. Operators that return
their input columns overwrite any that share a name with an output column and preserve the rest.
"""
