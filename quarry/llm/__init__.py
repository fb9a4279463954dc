"""Jobs that prepare web text for language-model training.

Each module holds one operator: quality scores, line de-duplication, SimHash
near-duplicates, benchmark decontamination, packing, token files, toxicity,
HTML extraction, document fingerprints, WARC archives, periodic runs of words,
ranked lexical search and chat formatting. ``jobs`` applies them to whole tables.
"""
